"""Series over time: regular slots without gaps, and periods in which a value held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.operators.ordered import CHUNK, Running, running_aggregates, with_chunks


def slot_series(df: DataFrame, key: str, time: str, value: str, slot_seconds: int, mean_slots: int) -> DataFrame:
    """Count and sum of ``value`` per key in every slot from the key's first record to its last, quiet slots as zeros.

    ``average`` is the mean sum of a slot and the ``mean_slots - 1`` before it, or of fewer at the start of a series.
    Records are summed per slot before any key's slots meet in one task, so a busy key costs no more than a quiet one.
    """
    size = slot_seconds * 1_000_000
    us = F.unix_micros(time)
    sums = df.groupBy(key, (us - F.pmod(us, F.lit(size))).alias("_slot")).agg(
        F.count(F.lit(1)).alias("readings"), F.sum(value).cast("long").alias("total"))
    slots = Window.partitionBy(key).orderBy("_slot")
    until = F.coalesce(F.lead("_slot").over(slots) - size, F.col("_slot"))
    full = sums.withColumn("_until", until).select(
        key, F.col("_slot").alias("_first"), "readings", "total", F.explode(F.sequence("_slot", "_until", F.lit(size))).alias("_slot"))
    measured = F.col("_slot") == F.col("_first")
    full = full.select(key, "_slot", *[F.when(measured, F.col(c)).otherwise(F.lit(0)).alias(c) for c in ("readings", "total")])
    return full.select(key, F.timestamp_micros("_slot").alias("slot_start"), "readings", "total",
                       F.avg("total").over(slots.rowsBetween(1 - mean_slots, 0)).alias("average"))


def value_periods(points: DataFrame, keys: list[str], time: str, value: str, num_chunks: int | None = None) -> DataFrame:
    """The periods in which ``value`` held, from its readings: ``keys, value, valid_from, valid_to``.

    A period starts at the first of consecutive readings with the same value, and ends where the next one starts; the
    last one of a key is open (null).  ``points`` has one reading per key and time, none of them null.  A key with very
    many readings is spread over stretches of time.
    """
    rows = with_chunks(points.withColumn("_us", F.unix_micros(time)), F.col("_us"), num_chunks)
    rows = rows.select(*keys, value, "_us", F.col(CHUNK).alias("_stretch"), F.struct("_us", F.col(value).alias("was")).alias("_point"))
    after = running_aggregates(rows, keys, ["_us"], [Running("_before", "max", "_point", inclusive=False)], chunk_cols=["_stretch"])
    starts = after.where(F.col("_before").isNull() | (F.col("_before.was") != F.col(value))).select(
        *keys, value, (-F.col("_us")).alias("_back"), (-F.col("_stretch")).alias("_stretch"))
    # Backwards in time, the latest start seen so far is the next one.
    ends = running_aggregates(starts, keys, ["_back"], [Running("_next", "max", "_back", inclusive=False)], chunk_cols=["_stretch"])
    return ends.select(*keys, value, F.timestamp_micros(-F.col("_back")).alias("valid_from"),
                       F.timestamp_micros(-F.col("_next")).alias("valid_to"))
