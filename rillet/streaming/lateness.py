"""Exact event-time windows on a stream: the watermark as data, carried between micro-batches.

Each micro-batch:

1. takes the high-water mark (largest event time so far) from a one-row table
   and prepends it as a carry record, so the watermark each record sees is the
   same as in one batch over all input (``rillet.operators.lateness``);
2. folds the on-time and allowed records into the windows' partial
   aggregates (count, sum, max, min, on-time and allowed counts), kept in a
   keyed table, and logs the records too late even for the allowed lateness
   (the side output);
3. fires every window the new watermark has passed by more than the allowed
   lateness: its final aggregates go
   to the append-only ``fired`` log of this batch and it leaves the table of
   open windows (whose snapshots keep only open windows, so the state stays
   as small as the windows within the watermark delay).

Fired windows plus the still-open ones give every window that received an
on-time record; at the end of the input that equals the batch result, however
the input was cut, provided records arrive in arrival order across
micro-batches.  A replayed micro-batch rewrites only its own batch folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.operators.lateness import ALLOWED, ON_TIME, TOO_LATE, lateness_classes
from rillet.sinks.tables import KeyedTable
from rillet.streaming.runner import require_order, run_batches


def exact_window_stream(stream: DataFrame, key: str, seq: str, time_ms: str, value: str,
                        window_ms: int, delay_ms: int, folder: str, lateness_ms: int = 0,
                        extra: list[str] | None = None,
                        timeout_s: float | None = None) -> tuple[KeyedTable, KeyedTable, KeyedTable]:
    """Per key and tumbling window of ``time_ms``: aggregates of ``value`` over on-time and allowed records.

    Returns ``(fired, open_windows, too_late)``.  Window rows hold ``key,
    window_start_ms, window_end_ms, records, total, largest, smallest,
    on_time_records, allowed_records``; a window stays open until the watermark
    passes its end plus ``lateness_ms``.  ``too_late`` logs the records too
    late even for the allowed lateness (``seq, key, time_ms, value`` and the
    ``extra`` columns), the side output.
    """
    extra = list(extra or [])
    spark = stream.sparkSession
    marks = KeyedTable(spark, f"{folder}/high_water", ["scope"], compact_every=10)
    windows = KeyedTable(spark, f"{folder}/open_windows", [key, "window_start_ms"], compact_every=10, live="open")
    fired = KeyedTable(spark, f"{folder}/fired", [key, "window_start_ms"])
    too_late = KeyedTable(spark, f"{folder}/too_late", [seq])
    counts = ["records", "on_time_records", "allowed_records"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        step = _classify_batch(batch, batch_id, marks, key, seq, time_ms, [value, *extra],
                               window_ms, delay_ms, lateness_ms)
        if step is None:
            return
        classified, new_high, marked = step
        too_late.write_batch(classified.filter(F.col("class") == TOO_LATE)
                             .select(seq, key, time_ms, value, *extra), batch_id)
        kept = classified.filter(F.col("class") != TOO_LATE)
        fresh = kept.groupBy(key, "window_start_ms").agg(
            F.count(F.lit(1)).alias("records"), F.sum(value).cast("long").alias("total"),
            F.max(value).cast("long").alias("largest"), F.min(value).cast("long").alias("smallest"),
            F.count_if(F.col("class") == ON_TIME).alias("on_time_records"),
            F.count_if(F.col("class") == ALLOWED).alias("allowed_records"))

        watermark = new_high - delay_ms - 1
        before = windows.read(before=batch_id)
        if before is not None:
            before = before.filter("open").select(key, "window_start_ms", "total", "largest", "smallest", *counts)
            merged = (before.alias("b").join(fresh.alias("f"), [key, "window_start_ms"], "full")
                      .select(key, "window_start_ms",
                              *[(F.coalesce(f"b.{c}", F.lit(0)) + F.coalesce(f"f.{c}", F.lit(0))).alias(c)
                                for c in counts],
                              _add("b.total", "f.total").alias("total"),
                              F.greatest("b.largest", "f.largest").alias("largest"),
                              F.least("b.smallest", "f.smallest").alias("smallest"),
                              F.col("f.records").isNotNull().alias("_touched")))
        else:
            merged = fresh.withColumn("_touched", F.lit(True))
        end = F.col("window_start_ms") + F.lit(window_ms)
        merged = (merged.withColumn("window_end_ms", end)
                        .withColumn("open", end - 1 + F.lit(lateness_ms) > F.lit(watermark)))
        changed = merged.filter(F.col("_touched") | ~F.col("open")).drop("_touched")
        fired.write_batch(changed.filter(~F.col("open")).drop("open"), batch_id)
        windows.write_batch(changed, batch_id)
        marks.write_batch(marked, batch_id)

    run_batches(stream, handle, f"{folder}/checkpoint", timeout_s=timeout_s)
    return fired, windows, too_late


def _classify_batch(batch: DataFrame, batch_id: int, marks: KeyedTable, key: str, seq: str, time_ms: str,
                    keep: list[str], window_ms: int, delay_ms: int, lateness_ms: int):
    """Classify one micro-batch's records with the watermark carried from earlier batches.

    Returns ``(classified, new_high, marked)`` or None for a batch without timed
    records; ``new_high`` is the high-water mark after the batch, and ``marked``
    the row that the caller stores once its own outputs are written.
    """
    spark = batch.sparkSession
    rows = (batch.filter(F.col(key).isNotNull() & F.col(time_ms).isNotNull())
                 .select(F.col(seq).cast("long").alias(seq), key, F.col(time_ms).cast("long").alias(time_ms),
                         *keep))
    stats = rows.agg(F.min(seq).alias("first"), F.max(seq).alias("last"),
                     F.max(time_ms).alias("high")).first()
    if stats["first"] is None:
        return None
    prior = marks.read(before=batch_id)
    mark = prior.first() if prior is not None else None   # one row
    high = mark["high"] if mark else None
    require_order(mark["last"] if mark else None, stats["first"], seq)
    timed = rows
    if high is not None:
        carry = spark.createDataFrame([(stats["first"] - 1, high)], f"{seq} long, {time_ms} long")
        timed = rows.unionByName(carry, allowMissingColumns=True)
    classified = (lateness_classes(timed, time_ms, window_ms, delay_ms, lateness_ms, seq=seq)
                  .filter(F.col(seq) >= F.lit(stats["first"])))
    new_high = stats["high"] if high is None else max(high, stats["high"])
    marked = spark.createDataFrame([("all", int(new_high), int(stats["last"]))], "scope string, high long, last long")
    return classified, new_high, marked


def lateness_classes_stream(stream: DataFrame, key: str, seq: str, time_ms: str, window_ms: int, delay_ms: int,
                            lateness_ms: int, folder: str, timeout_s: float | None = None) -> KeyedTable:
    """Every record with the exact watermark it saw and its class, on a stream (a log per batch)."""
    spark = stream.sparkSession
    marks = KeyedTable(spark, f"{folder}/high_water", ["scope"], compact_every=10)
    classes = KeyedTable(spark, f"{folder}/classes", [seq])

    def handle(batch: DataFrame, batch_id: int) -> None:
        step = _classify_batch(batch, batch_id, marks, key, seq, time_ms, [], window_ms, delay_ms, lateness_ms)
        if step is None:
            return
        classified, _, marked = step
        classes.write_batch(classified.select(seq, key, time_ms, "window_start_ms", "watermark", "class"), batch_id)
        marks.write_batch(marked, batch_id)

    run_batches(stream, handle, f"{folder}/checkpoint", timeout_s=timeout_s)
    return classes


def all_windows(fired: KeyedTable, open_windows: KeyedTable) -> DataFrame | None:
    """Fired windows plus those still open (as if the input ended now)."""
    done = fired.history()
    pending = open_windows.read()
    parts = []
    if done is not None:
        parts.append(done.drop("batch_id"))
    if pending is not None:
        parts.append(pending.filter("open").drop("open"))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _add(a: str, b: str):
    return F.when(F.col(a).isNull() & F.col(b).isNull(), F.lit(None)).otherwise(
        F.coalesce(F.col(a), F.lit(0)) + F.coalesce(F.col(b), F.lit(0)))
