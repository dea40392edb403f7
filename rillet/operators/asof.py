"""As-of join: for each row, the latest row of another table at or before its time.

Both tables are put into one order by time, and the latest match so far is a running maximum.
``rillet.operators.ordered`` computes it range by range of time, so a key with very many rows is
spread over many tasks, and no pairs of rows are formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.operators.ordered import Running, running_aggregates


def join_latest_before(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str, within: int,
                       ties: list[str], values: list[str], drop_copies: bool = False) -> DataFrame:
    """Add ``values`` of the latest row of ``right`` with the same ``key`` and ``0 <= left_time - right_time <= within``.

    Times are whole numbers of one unit.  Of several rows at the latest time, the one with the largest ``ties``,
    in order, is taken.  Every row of ``left`` stays, with nulls where there is no match or its key or
    time is null.  With ``drop_copies``, rows of ``left`` that are equal in all columns are taken once.
    """
    names = left.columns
    row, match = F.struct(*names), F.struct(F.col(right_time).cast("long").alias("_at"), *dict.fromkeys(ties + values))
    usable = right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull()).select(
        F.col(key).alias("_key"), F.col(right_time).cast("long").alias("_time"), F.lit(0).alias("_order"), match.alias("_match"))
    timed = F.col(key).isNotNull() & F.col(left_time).isNotNull()
    rows = left.where(timed).select(F.col(key).alias("_key"), F.col(left_time).cast("long").alias("_time"),
                                    F.lit(1).alias("_order"), row.alias("_row"))
    # Matches at the very time of a row come before it.
    seen = running_aggregates(rows.unionByName(usable, allowMissingColumns=True), ["_key"], ["_time", "_order"],
                              [Running("_latest", "max", "_match")],
                              dedupe_on=["_time", "_order", "_row", "_match"] if drop_copies else None)
    near = F.col("_time") - F.col("_latest._at") <= F.lit(within)
    found = seen.where("_order = 1").select("_row.*", *[F.when(near, F.col(f"_latest.{v}")).alias(v) for v in values])
    rest = left.where(~timed)
    if drop_copies:
        rest = rest.dropDuplicates()
    return found.unionByName(rest.select(*names, *[F.lit(None).cast(right.schema[v].dataType).alias(v) for v in values]))
