"""Publishing to a partitioned log, and writing one result to several sinks.

``publish`` writes rows with Kafka's sink columns (``topic``, optional
``partition``, ``key``, ``value``).  With bootstrap servers it uses Spark's
Kafka sink (``spark-sql-kafka`` on the classpath); with a folder it writes the
same rows as Parquet, a file-backed topic that other jobs can read back.
Kafka delivery is at-least-once; the folder form is exactly-once per batch.

``publish_stream`` publishes a stream of files to a file-backed topic with offsets, which
``rillet.sources.log_source`` reads: each line once, in the order of its file.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.sinks.tables import KeyedTable
from rillet.streaming.runner import run_batches


def round_robin(num_partitions: int) -> Column:
    """A partition number that rotates from record to record within each task.

    It follows the row position inside the task, so it is the same on retry.
    """
    return F.pmod(F.monotonically_increasing_id(), F.lit(num_partitions)).cast("int")


def topic_rows(df: DataFrame, topic_name: str, value: Column, key: Column | None = None,
               partition: Column | None = None) -> DataFrame:
    cols = [F.lit(topic_name).alias("topic"), value.cast("string").alias("value")]
    if key is not None:
        cols.append(key.cast("string").alias("key"))
    if partition is not None:
        cols.append(partition.cast("int").alias("partition"))
    return df.select(*cols)


def publish(rows: DataFrame, servers: str | None = None, folder: str | None = None,
            mode: str = "append") -> None:
    """Publish topic rows to Kafka (``servers``) or to a file-backed topic (``folder``)."""
    if servers:
        rows.write.format("kafka").option("kafka.bootstrap.servers", servers).save()
    elif folder:
        rows.write.mode(mode).parquet(folder)
    else:
        raise ValueError("give bootstrap servers or a folder")


def fan_out(df: DataFrame, sinks: list[Callable[[DataFrame], None]]) -> None:
    """Compute ``df`` once and write it to several sinks.

    The result is persisted (memory, spilling to disk) for the duration of the
    writes and released afterwards.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for sink in sinks:
            sink(cached)
    finally:
        cached.unpersist()


def publish_stream(lines: DataFrame, log: str, topic_name: str, file: str, line_no: str, value: str, state: str,
                   num_partitions: int = 3) -> None:
    """Publish the lines of files to ``<log>/topic=<topic_name>``, until the input available now is consumed.

    A record's key is its file, its value the line as it is, and its header ``line_no`` the line's number.
    All lines of a file go to the partition that the file's name chooses, with offsets that rise with
    the line number.  ``state`` keeps the read position and, for each file, the last line published.  Lines up to
    there are taken for re-delivered and add nothing, so a file may be delivered again, or grow.

    A batch that is replayed after a failure gives the same offsets and replaces its own files.
    """
    published = KeyedTable(lines.sparkSession, f"{state}/published", ["file"], compact_every=10)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(F.col(file).alias("file"), F.col(line_no).cast("long").alias("line"), F.col(value).alias("value"))
        rows = rows.dropDuplicates(["file", "line"])
        files = rows.groupBy("file").agg(F.min("line").alias("first"), F.max("line").alias("last")).withColumn(
            "partition", F.pmod(F.xxhash64("file"), F.lit(num_partitions)).cast("int"))
        earlier = published.read(before=batch_id)
        if earlier is None:
            files = files.withColumn("after", F.col("first") - 1).withColumn("end", F.lit(0).cast("long"))
        else:
            ends = earlier.groupBy("partition").agg(F.max("next_offset").alias("end"))    # one row per topic partition
            files = (files.join(earlier.select("file", F.col("last").alias("done")), "file", "left")
                     .join(F.broadcast(ends), "partition", "left")
                     .withColumn("after", F.coalesce("done", F.col("first") - 1)).withColumn("end", F.coalesce("end", F.lit(0))))
        # Each file gets a stretch of offsets, one per line, behind those of the files before it.
        upto = Window.partitionBy("partition").orderBy("file").rowsBetween(Window.unboundedPreceding, 0)
        files = files.where(F.col("last") > F.col("after")).withColumn(
            "next_offset", F.col("end") + F.sum(F.col("last") - F.col("after")).over(upto))
        published.upsert(files.select("file", "partition", "after", "last", "next_offset"), batch_id)
        placed = published.history(before=batch_id + 1).where(F.col("batch_id") == batch_id).drop("batch_id")
        records = rows.join(placed, "file").where(F.col("line") > F.col("after")).select(
            F.lit(topic_name).alias("topic"), "partition", F.lit(batch_id).alias("batch"),
            (F.col("next_offset") - 1 - F.col("last") + F.col("line")).alias("offset"),
            F.current_timestamp().alias("timestamp"), F.col("file").alias("key"), "value",
            F.create_map(F.lit("line_no"), F.col("line").cast("string")).alias("headers"))
        (records.repartitionByRange("partition", "offset").sortWithinPartitions("partition", "offset")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("topic", "partition", "batch").parquet(log))

    run_batches(lines, handle, f"{state}/checkpoint")
