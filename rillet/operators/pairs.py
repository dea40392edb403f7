"""Counting which items go together, with groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Items of one group that a task pairs at a time with as many others.
BLOCK_ITEMS = 1000


def count_pairs(items: DataFrame, group: str, item: str, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """``item_a, item_b, together``: in how many groups two different items occur both, the smaller item first.

    ``items`` has one row per group and item, neither null.  A group with more than ``block_items`` items is cut into blocks, and
    each pair of blocks is paired by itself, so a very large group is spread over many tasks.
    """
    sizes = items.groupBy(group).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    rows = items.select(group, item).join(sizes, group).withColumn("_blocks", F.ceil(F.col("_n") / block_items).cast("int"))
    own, other = F.pmod(F.xxhash64(item), "_blocks").cast("int"), F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    # Two items meet once, where the first one's block is the row and the second one's the column.
    a = rows.select(group, F.col(item).alias("item_a"), own.alias("_row"), other.alias("_column"))
    b = rows.select(group, F.col(item).alias("item_b"), other.alias("_row"), own.alias("_column"))
    return a.join(b, [group, "_row", "_column"]).where("item_a < item_b").groupBy("item_a", "item_b").agg(
        F.count(F.lit(1)).alias("together"))
