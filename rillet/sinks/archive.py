"""An archive of log topics: rolling text files in folders by topic, day and 10-minute bucket.

Each record is one line of JSON, so that line breaks in a value survive and a null value
differs from an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.functions.json import encode_json
from rillet.functions.time import floor_millis, utc_date_string, utc_hhmm
from rillet.sinks.files import lines_per_file, write_rolling_text
from rillet.sinks.tables import KeyedTable
from rillet.streaming.runner import run_batches

BUCKET_MS = 600_000
# Offsets of a topic partition that one task writes to a folder.
TASK_OFFSETS = 100_000
FOLDERS = ["topic", "day", "bucket", "batch"]
ARCHIVED = "topic string, partition int, offset long, day string, bucket string, value string"


def positions(spark: SparkSession, folder: str) -> KeyedTable:
    """The last archived offset of every topic partition, for another run to start from."""
    return KeyedTable(spark, f"{folder}/positions", ["topic", "partition"], compact_every=10)


def archive_topics(records: DataFrame, folder: str, max_records: int = 1_000_000, max_bytes: int = 128 << 20,
                   processing_time: str | None = None) -> StreamingQuery:
    """Archive a stream of log records under ``<folder>/data``.

    Files roll over after ``max_records`` lines, before they pass ``max_bytes`` bytes, and with every
    micro-batch, so the trigger interval ``processing_time`` is the limit on time; without it, the input available
    now is archived.  A run goes on where the last one in ``folder`` stopped.  A replayed micro-batch
    replaces its own files.
    """
    reached = positions(records.sparkSession, folder)

    def write(batch: DataFrame, batch_id: int) -> None:
        ms = floor_millis(F.unix_millis("timestamp"), BUCKET_MS)
        lines = batch.select("topic", "partition", "offset", utc_date_string(ms, "yy-MM-dd").alias("day"),
                             utc_hhmm(ms).alias("bucket"), F.lit(batch_id).alias("batch"),
                             encode_json("partition", "offset", "value").alias("line"))
        ends = lines.groupBy("topic", "partition").agg(F.max("offset").alias("offset"), F.max(F.octet_length("line")).alias("longest"))
        reached.upsert(ends, batch_id)
        longest = reached.history(before=batch_id + 1).where(F.col("batch_id") == batch_id).agg(F.max("longest")).first()[0]
        if longest is not None:
            # A folder's records sit together, so that it gets one file and not one from every task.
            together = lines.repartition(*FOLDERS, F.floor(F.col("offset") / TASK_OFFSETS))
            write_rolling_text(together, f"{folder}/data", "line", "records", lines_per_file(longest, max_records, max_bytes),
                               FOLDERS, "overwrite")

    return run_batches(records, write, f"{folder}/checkpoint", processing_time=processing_time)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """``topic, partition, offset, day, bucket, value`` of every archived record."""
    rows = spark.read.schema(ARCHIVED).json(f"{folder}/data")
    return rows.select("topic", "partition", "offset", "day", "bucket", "value")
