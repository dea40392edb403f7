"""Stream forms of the window and changelog operators.

Native forms use Spark's own watermark (``withWatermark``): state is dropped
once the watermark passes a window, late rows are dropped and only counted.
Spark advances the watermark between micro-batches, so a record can be taken
or dropped depending on where batches are cut; the exact, cut-independent
classification is ``rillet.operators.lateness``.

``changelog_stream`` emits the retract changelog of a grouped sum on a stream
and equals the batch changelog however the input is cut: each micro-batch
starts from the keys' totals kept in a keyed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.operators.changelog import retract_changelog
from rillet.sinks.tables import KeyedTable
from rillet.streaming.runner import require_order, run_batches


def with_event_time(df: DataFrame, time_ms: str, name: str = "event_ts") -> DataFrame:
    """Promote an epoch-millisecond column to the event-time timestamp ``name``."""
    return df.withColumn(name, F.timestamp_millis(F.col(time_ms)))


def window_aggregate_stream(stream: DataFrame, keys: list[str], ts: str, size: str, delay: str | None,
                            aggs: list) -> DataFrame:
    """Per key and tumbling event-time window, with a bounded-disorder watermark.

    ``aggs`` are aliased aggregate columns.  ``delay`` sets the watermark; pass
    None when the stream already has one.  Use append mode to emit each window
    once, when the watermark passes its end.
    """
    watermarked = stream.withWatermark(ts, delay) if delay else stream
    out = watermarked.groupBy(*keys, F.window(ts, size).alias("w")).agg(*aggs)
    values = [c for c in out.columns if c not in keys and c != "w"]
    return out.select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *values)


def session_stream(stream: DataFrame, keys: list[str], ts: str, gap: str, aggs: list) -> DataFrame:
    """Per key, sessions that end after more than ``gap`` of silence.

    For complete mode, in which Spark keeps every session and joins two when a
    record between them comes late.
    """
    out = (stream.groupBy(*keys, F.session_window(ts, gap).alias("s"))
                 .agg(*aggs))
    values = [c for c in out.columns if c not in keys and c != "s"]
    return out.select(*keys, F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"), *values)


def processing_time_windows(stream: DataFrame, keys: list[str], size: str, aggs: list,
                            stamp: str = "processing_time") -> DataFrame:
    """Per key, tumbling windows of the clock at ingest (stamped per micro-batch)."""
    stamped = stream.withColumn(stamp, F.current_timestamp())
    return window_aggregate_stream(stamped, keys, stamp, size, "0 seconds", aggs)


def allowed_lateness_stream(stream: DataFrame, keys: list[str], ts: str, size: str, delay_s: int,
                            lateness_s: int, aggs: list) -> DataFrame:
    """Windows kept open ``lateness_s`` longer than the watermark delay; update mode
    re-emits a window's corrected result when a late record arrives."""
    return window_aggregate_stream(stream, keys, ts, size, f"{delay_s + lateness_s} seconds", aggs)


def changelog_stream(stream: DataFrame, key: str, seq: str, value: str, table_path: str, out_path: str,
                     checkpoint: str, timeout_s: float | None = None) -> KeyedTable:
    """Retract changelog of ``sum(value)`` per key on a stream, written per micro-batch.

    Each batch's changes go to ``<out_path>/batch_id=<n>``.  The keys' totals
    are kept in a keyed table (a key present there is not new); a batch starts
    from them by prepending one carry row per key, whose own changes are dropped.
    """
    spark = stream.sparkSession
    totals = KeyedTable(spark, table_path, [key], compact_every=10)
    changes_out = KeyedTable(spark, out_path, [seq, "is_add"])
    marks = KeyedTable(spark, f"{table_path}_order", ["scope"], compact_every=10)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(F.col(seq).cast("long").alias(seq), F.col(key), F.col(value).cast("long").alias(value))
        prior = totals.read(before=batch_id)
        first, last = rows.agg(F.min(seq), F.max(seq)).first()
        if first is None:
            return
        mark = marks.read(before=batch_id)
        require_order(mark.first()["last"] if mark is not None else None, first, seq)
        if prior is not None:
            carry = (prior.join(rows.select(key).distinct(), key, "left_semi")
                          .select(F.lit(first - 1).alias(seq), key, F.col("total").alias(value)))
            changes = retract_changelog(carry.unionByName(rows), key, seq, value).filter(F.col(seq) >= F.lit(first))
        else:
            changes = retract_changelog(rows, key, seq, value)
        changes_out.write_batch(changes, batch_id)
        carried = rows if prior is None else carry.unionByName(rows)
        totals.write_batch(carried.groupBy(key).agg(F.sum(value).alias("total")), batch_id)
        marks.write_batch(spark.createDataFrame([("all", int(last))], "scope string, last long"), batch_id)

    run_batches(stream, handle, checkpoint, timeout_s=timeout_s)
    return changes_out
