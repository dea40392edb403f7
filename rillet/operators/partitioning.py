"""Data distribution: by key, rebalanced, seeded random, global, custom and replicated.

These decide which processing partition a row lands in.  Placement is stated
with Spark's repartitioning operators, so it holds on retries as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def partition_by_key(df: DataFrame, keys: list[str], num_partitions: int) -> DataFrame:
    """Put rows with equal keys into the same partition (hash partitioning)."""
    return df.repartition(num_partitions, *keys)


def rebalance(df: DataFrame, num_partitions: int) -> DataFrame:
    """Even out partition sizes (round-robin)."""
    return df.repartition(num_partitions)


def partition_random(df: DataFrame, num_partitions: int, row_key: str, seed: int = 0,
                     partition: str = "partition") -> DataFrame:
    """Spread rows uniformly at random; ``partition`` tells where each row went.

    The draw is a seeded hash of a unique row key, so a task that runs again places its rows as before.
    """
    draw = F.pmod(F.xxhash64(F.col(row_key), F.lit(seed)), F.lit(num_partitions)).cast("int")
    return partition_custom(df.withColumn(partition, draw), F.col(partition), num_partitions)


def gather(df: DataFrame) -> DataFrame:
    """Gather a (small) result into one partition."""
    return df.repartition(1)


def partition_custom(df: DataFrame, partition: Column, num_partitions: int) -> DataFrame:
    """Place each row in the partition numbered by ``partition`` (an int in ``[0, n)``)."""
    return df.repartitionById(num_partitions, partition)


def replicate_to_shards(df: DataFrame, num_shards: int, shard: str = "shard") -> DataFrame:
    """Give each of ``num_shards`` shards a copy of every row, shard ``i`` in partition ``i``."""
    copies = df.select(F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1))).alias(shard), "*")
    return partition_custom(copies, F.col(shard), num_shards)


def partition_profile(df: DataFrame, stage: str) -> DataFrame:
    """Rows per processing partition of ``df``, labelled with ``stage``."""
    return (df.groupBy(F.spark_partition_id().alias("partition"))
              .agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(stage).alias("stage"), "partition", "rows"))


def with_partition_id(df: DataFrame, name: str = "partition") -> DataFrame:
    """Record the processing partition each row sits in."""
    return df.withColumn(name, F.spark_partition_id())
