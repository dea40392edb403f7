"""Restartable streaming jobs.

Each job reads a stream, keeps its read position and state under
``checkpoint`` and merges every micro-batch into a durable keyed table (see
``rillet.sinks.tables.KeyedTable``).  Stopping and starting the job again with
the same checkpoint resumes without losing or repeating input: Spark replays
an unfinished batch with the same id, and the table ignores a batch it has
already committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.functions.text import tokenize_space
from rillet.sinks.tables import KeyedTable
from rillet.streaming.runner import run_batches

# Keyed output tables are compacted into a snapshot every this many batches.
COMPACT_EVERY = 10


def dedupe_by_seq(stream: DataFrame, seq: str = "seq") -> DataFrame:
    """Drop replayed deliveries (same ``seq``), in whatever order the records arrive.

    The state store keeps one entry per record, the price of losing none.
    """
    return stream.dropDuplicates([seq])


def resumable_user_totals(stream: DataFrame, table_path: str, checkpoint: str,
                          timeout_s: float | None = None) -> KeyedTable:
    """Per-user order count and money total, kept in Spark state and upserted into a table."""
    totals = (dedupe_by_seq(stream).filter(F.col("user_id").isNotNull())
              .groupBy("user_id")
              .agg(F.count(F.lit(1)).alias("orders"), F.sum("money").cast("long").alias("money")))
    table = KeyedTable(stream.sparkSession, table_path, ["user_id"], COMPACT_EVERY)
    run_batches(totals, table.upsert, checkpoint, output_mode="update", timeout_s=timeout_s)
    return table


def checkpointed_word_count(lines: DataFrame, table_path: str, topic_path: str, checkpoint: str,
                            value: str = "value", timeout_s: float | None = None) -> KeyedTable:
    """Streaming word count publishing every updated total as ``word:::count``.

    Each micro-batch's messages go to ``<topic_path>/batch_id=<n>`` (replaced
    on replay) and the totals are upserted into the keyed table.
    """
    counts = (lines.select(F.explode(tokenize_space(value)).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("count")))
    table = KeyedTable(lines.sparkSession, table_path, ["word"], COMPACT_EVERY)

    def publish(batch: DataFrame, batch_id: int) -> None:
        rendered = batch.withColumn("message", F.concat(F.col("word"), F.lit(":::"), F.col("count").cast("string")))
        rendered.select(F.lit("word_counts").alias("topic"), F.col("message").alias("value")) \
            .write.mode("overwrite").parquet(f"{topic_path}/batch_id={batch_id}")
        table.upsert(rendered.select("word", "count", "message"), batch_id)

    run_batches(counts, publish, checkpoint, output_mode="update", timeout_s=timeout_s)
    return table


def upsert_frequency_sums(tallies: DataFrame, table_path: str, checkpoint: str,
                          timeout_s: float | None = None) -> KeyedTable:
    """The continuous grouped frequency sum, merged into a table keyed by word."""
    sums = (tallies.groupBy("word")
            .agg(F.sum("frequency").cast("long").alias("frequency"), F.max("seq").alias("updated_seq")))
    table = KeyedTable(tallies.sparkSession, table_path, ["word"], COMPACT_EVERY)
    run_batches(sums, table.upsert, checkpoint, output_mode="update", timeout_s=timeout_s)
    return table


def first_arrivals_table(stream: DataFrame, table_path: str, checkpoint: str,
                         timeout_s: float | None = None) -> KeyedTable:
    """Keep the arrival with the smallest ``seq`` of each order id, in whatever order they are read."""
    table = KeyedTable(stream.sparkSession, table_path, ["order_id"], COMPACT_EVERY)

    def merge(batch: DataFrame, batch_id: int) -> None:
        first = F.min(F.struct("seq", "user_id", "money", "event_time")).alias("r")
        firsts = (batch.groupBy("order_id").agg(first)
                       .select("order_id", "r.seq", "r.user_id", "r.money", "r.event_time"))
        earlier = table.read(before=batch_id)
        if earlier is not None:
            known = earlier.select("order_id", F.col("seq").alias("_known"))
            firsts = (firsts.join(known, "order_id", "left")
                            .filter(F.col("_known").isNull() | (F.col("seq") < F.col("_known"))).drop("_known"))
        table.upsert(firsts, batch_id)

    run_batches(stream, merge, checkpoint, timeout_s=timeout_s)
    return table
