"""Insert/retract changelogs of a continuously updated grouped aggregate.

Spark never emits an aggregate's old value.  For a grouped sum over an
insert-only input taken in arrival order, each record yields:

* an add ``(key, current)`` when the key is new;
* a retraction ``(key, previous)`` then an add ``(key, current)`` when the
  value changed;
* nothing when the value did not change.

Adds minus retractions leave one live row per key, equal to the batch result.
The running values come from the chunked order, so a hot key is not gathered
into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.operators.ordered import Running, running_aggregates


def retract_changelog(df: DataFrame, key: str, seq: str, value: str,
                      out_value: str | None = None) -> DataFrame:
    """``seq, is_add, key, <value>`` rows of the retract changelog of ``sum(value)`` per key."""
    name = out_value or value
    running = running_aggregates(df, [key], [seq], [
        Running("_cur", "sum", value),
        Running("_prev", "sum", value, inclusive=False),
        Running("_before", "count", None, inclusive=False),
    ])
    add = F.struct(F.lit(True).alias("is_add"), F.col("_cur").cast("long").alias(name))
    retract = F.struct(F.lit(False).alias("is_add"), F.col("_prev").cast("long").alias(name))
    changes = (F.when(F.col("_before") == 0, F.array(add))
                .when(~F.col("_cur").eqNullSafe(F.col("_prev")), F.array(retract, add))
                .otherwise(F.array().cast(f"array<struct<is_add:boolean,{name}:bigint>>")))
    return (running.select(seq, key, F.explode(changes).alias("c"))
                   .select(seq, "c.is_add", key, F.col("c." + name).alias(name)))


def filter_changelog(changes: DataFrame, condition) -> DataFrame:
    """Filter a changelog row by row, so that a key's retraction passes along with its add.

    Filtering the changelog (not the aggregate) keeps downstream state right
    when a key stops matching the condition.
    """
    return changes.filter(condition)


def apply_changelog(changes: DataFrame, key: str, seq: str) -> DataFrame:
    """Live rows of a changelog: per key, the last add if it was not retracted afterwards."""
    last = F.max(F.struct(F.col(seq), F.col("is_add"), *[F.col(c) for c in changes.columns
                                                         if c not in (seq, "is_add", key)])).alias("_l")
    return (changes.groupBy(key).agg(last).filter(F.col("_l.is_add"))
                   .select(key, "_l.*").drop(seq, "is_add"))


def snapshot_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """What changed between two states of a table: ``key, change`` (insert, update or delete) and the values.

    A deleted row has the values it had before.  Null equals null.  ``key`` is unique in both and never null.
    """
    values = [c for c in after.columns if c != key]
    was = before.select(key, F.struct(*values).alias("_was"))
    now = after.select(key, F.struct(*values).alias("_now"))
    change = (F.when(F.col("_was").isNull(), "insert").when(F.col("_now").isNull(), "delete")
              .when(~F.col("_was").eqNullSafe(F.col("_now")), "update"))
    return (was.join(now, key, "full_outer").withColumn("change", change).where("change is not null")
            .select(key, "change", F.coalesce("_now", "_was").alias("_row")).select(key, "change", "_row.*"))
