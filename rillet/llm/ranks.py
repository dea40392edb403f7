"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 1_000_000


def numbered(df: DataFrame, group: str, order: list[str], rows: int, name: str) -> DataFrame:
    """Number the rows of each ``group`` (never null) from 0 without gaps, as column ``name``.

    A large group is cut into blocks by a hash of the ``order`` columns; rows are numbered
    inside their block, after the rows of the blocks before it.  ``rows`` is the number of
    rows of ``df``, which should be a stored table, since it is read twice.
    """
    blocks = F.lit(max(1, rows // ROWS_PER_BLOCK))
    df = df.withColumn("_block", F.pmod(F.xxhash64(*order), blocks))
    before = df.groupBy(group, "_block").agg(F.count(F.lit(1)).alias("_n")).select(
        group, "_block", (F.sum("_n").over(Window.partitionBy(group).orderBy("_block")) - F.col("_n")).alias("_before"))
    inside = F.row_number().over(Window.partitionBy(group, "_block").orderBy(*order))
    return df.join(before, [group, "_block"]).withColumn(name, F.col("_before") + inside - 1).drop("_block", "_before")
