"""Small inputs stated in code: typed rows and integer sequences."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def from_values(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """A typed table from literal rows, with an explicit schema (never inferred)."""
    return spark.createDataFrame(list(rows), schema)


def sequence(spark: SparkSession, first: int, last: int, num_partitions: int | None = None,
             name: str = "value") -> DataFrame:
    """The integers ``first`` to ``last``, both included, generated in parallel."""
    df = spark.range(first, last + 1, 1, num_partitions) if num_partitions else spark.range(first, last + 1)
    return df.withColumnRenamed("id", name)
