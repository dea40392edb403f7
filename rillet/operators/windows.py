"""Time windows (tumbling, offset, sliding, session) and count windows.

Tumbling and sliding windows are Spark's ``window`` grouping with a partial
aggregate.  Sessions and count windows depend on each key's order, so they
are built on the chunked order of ``rillet.operators.ordered`` and a hot key
is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.operators.ordered import CHUNK, Running, running_aggregates, with_chunks
from rillet.session import checkpoint_root


def stamp_processing_time(df: DataFrame, column: str = "processing_time",
                          recorded: str | None = None) -> DataFrame:
    """Time each record by the clock at ingest; a recorded time, when given, is used instead.

    ``current_timestamp()`` is fixed once per query or micro-batch.
    """
    now = F.current_timestamp()
    return df.withColumn(column, F.coalesce(F.col(recorded), now) if recorded else now)


def window_sum(df: DataFrame, keys: list[str], time: str, value: str, size: str,
               slide: str | None = None, offset: str | None = None,
               total: str = "total_count") -> DataFrame:
    """Sum of ``value`` per key and time window (tumbling, sliding or offset tumbling)."""
    if offset is not None:
        w = F.window(time, size, slide or size, offset)
    elif slide is not None:
        w = F.window(time, size, slide)
    else:
        w = F.window(time, size)
    return (df.groupBy(*keys, w.alias("w"))
              .agg(F.sum(value).cast("long").alias(total))
              .select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), total))


def keyed_sessions(df: DataFrame, key: str, time: str, gap_seconds: int, value: str,
                   num_chunks: int | None = None) -> DataFrame:
    """Per key, bursts of records that end after more than ``gap_seconds`` of silence.

    A gap of exactly ``gap_seconds`` continues a session.  Returns ``key,
    session_start, session_end`` (last record + gap), ``readings`` and
    ``total_count``.

    Plan: cut time into row-balanced chunks; build sessions inside each
    ``(key, chunk)`` with ``session_window`` (one shuffle of the records; the
    sessions are checkpointed); then stitch sessions that continue across a
    chunk boundary using a table with one row per key and chunk.
    """
    gap_us = gap_seconds * 1_000_000
    chunked = with_chunks(df, F.unix_micros(F.col(time)), num_chunks)
    partial = (chunked.groupBy(key, CHUNK, F.session_window(time, f"{gap_seconds} seconds"))
                      .agg(F.min(time).alias("start"), F.max(time).alias("last"),
                           F.count(F.lit(1)).alias("readings"), F.sum(value).alias("total")))
    # The per-chunk sessions feed two branches; materialise them once in the shared
    # checkpoint folder instead of shuffling the records twice.
    checkpoint_root(df.sparkSession)
    partial = partial.checkpoint(eager=True)
    bounds = (partial.groupBy(key, CHUNK)
                     .agg(F.min("start").alias("first_start"), F.max("last").alias("last_last"),
                          F.max("start").alias("last_start"), F.count(F.lit(1)).alias("sessions")))
    w = Window.partitionBy(key).orderBy(CHUNK)
    prev_last = F.lag("last_last").over(w)
    cont = prev_last.isNotNull() & (F.unix_micros("first_start") - F.unix_micros(prev_last) <= gap_us)
    bounds = bounds.withColumn("cont", F.coalesce(cont, F.lit(False)))
    passthrough = (F.col("sessions") == 1) & F.col("cont")
    head = F.last(F.when(~passthrough, F.col("last_start")), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, 0))
    bounds = bounds.withColumn("head", head).withColumn("prev_head", F.lag("head").over(w))
    joined = partial.join(bounds.select(key, CHUNK, "first_start", "cont", "prev_head"), [key, CHUNK])
    merged_start = F.when((F.col("start") == F.col("first_start")) & F.col("cont"),
                          F.col("prev_head")).otherwise(F.col("start"))
    return (joined.groupBy(key, merged_start.alias("session_start"))
                  .agg(F.max("last").alias("last"), F.sum("readings").cast("long").alias("readings"),
                       F.sum("total").cast("long").alias("total_count"))
                  .select(key, "session_start",
                          (F.col("last") + F.expr(f"INTERVAL {gap_seconds} SECONDS")).alias("session_end"),
                          "readings", "total_count"))


def count_window_tumbling(df: DataFrame, key: str, seq: str, value: str, size: int,
                          num_chunks: int | None = None) -> DataFrame:
    """Sum of each full group of ``size`` consecutive records per key; a partial last group emits nothing."""
    numbered = running_aggregates(df, [key], [seq], [Running("_n", "count")], num_chunks=num_chunks)
    group_no = (F.floor((F.col("_n") - 1) / size) + 1).cast("long").alias("group_no")
    return (numbered.groupBy(key, group_no)
                    .agg(F.count(F.lit(1)).alias("_size"), F.max(seq).alias("last_seq"),
                         F.sum(value).cast("long").alias("total_count"))
                    .filter(F.col("_size") == size)
                    .select(key, "group_no", "last_seq", "total_count"))


def count_window_sliding(df: DataFrame, key: str, seq: str, value: str, size: int, slide: int,
                         num_chunks: int | None = None) -> DataFrame:
    """On every ``slide``-th record of a key, the sum of its last ``size`` records (fewer at the start).

    Each record is sent to the results that it belongs to, and these are summed before they are shuffled.
    """
    numbered = running_aggregates(df, [key], [seq], [Running("_n", "count")], num_chunks=num_chunks)
    first = F.ceil(F.col("_n") / slide).cast("long") * slide
    last = F.floor((F.col("_n") + (size - 1)) / slide).cast("long") * slide
    ends = F.when(first <= last, F.sequence(first, last, F.lit(slide).cast("long")))
    return (numbered.select(key, seq, value, "_n", F.explode(ends).alias("_end"))
                    .groupBy(key, "_end")
                    .agg(F.max(F.when(F.col("_n") == F.col("_end"), F.col(seq))).alias(seq),
                         F.count(F.lit(1)).cast("int").alias("readings"), F.sum(value).cast("long").alias("total_count"))
                    .where(F.col(seq).isNotNull())      # the record that would have closed the window never came
                    .select(seq, key, "readings", "total_count"))
