"""Keyed aggregates: word counts, grouped sums, folds, max-by and heavy hitters.

All of them are hash aggregates with a partial (map-side) step, so a hot key
is combined before the shuffle and never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def explode_tokens(df: DataFrame, tokens: Column, keep: list[str] | None = None,
                   word: str = "word", position: str | None = None) -> DataFrame:
    """One row per token.  With ``position``, the 1-based index of the token in its array."""
    keep = keep or []
    if position:
        return (df.select(*keep, F.posexplode(tokens).alias("_pos", word))
                  .withColumn(position, (F.col("_pos") + 1).cast("int")).drop("_pos"))
    return df.select(*keep, F.explode(tokens).alias(word))


def word_count(tokens_df: DataFrame, word: str = "word", count: str = "count") -> DataFrame:
    """Occurrences per distinct token (exact comparison)."""
    return tokens_df.groupBy(word).agg(F.count(F.lit(1)).alias(count))


def keyed_totals(df: DataFrame, keys: list[str], value: str, count_name: str = "count",
                 sum_name: str | None = None) -> DataFrame:
    """Per key: number of records and the sum of non-null ``value`` (null if all null)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name),
                                 F.sum(value).cast("long").alias(sum_name or value))


def group_sum(df: DataFrame, keys: list[str], value: str, name: str | None = None) -> DataFrame:
    """Relational grouped sum of ``value`` (nulls ignored, null when all are null)."""
    return df.groupBy(*keys).agg(F.sum(value).cast("long").alias(name or value))


def keyed_reduce(df: DataFrame, keys: list[str], value: str, reducer: str = "sum",
                 name: str | None = None) -> DataFrame:
    """Fold each key's values with an associative function: ``sum``, ``max``, ``min`` or ``product``."""
    funcs = {"sum": F.sum, "max": F.max, "min": F.min, "product": F.product}
    return df.groupBy(*keys).agg(funcs[reducer](value).alias(name or value))


def max_by_record(df: DataFrame, keys: list[str], value: str, seq: str, columns: list[str]) -> DataFrame:
    """Per key, the whole record with the largest non-null ``value``; the smallest ``seq`` wins a tie."""
    best = F.max(F.struct(F.col(value).alias("_v"), (-F.col(seq)).alias("_s"),
                          *[F.col(c).alias(c) for c in columns])).alias("_best")
    return (df.filter(F.col(value).isNotNull()).groupBy(*keys).agg(best)
              .select(*keys, *[F.col("_best." + c).alias(c) for c in columns]))


def heavy_hitters(tokens_df: DataFrame, share: float, word: str = "word",
                  count: str = "count") -> DataFrame:
    """Tokens making up at least ``share`` of all tokens, with their counts.

    One scan of the text: counts are combined map-side, and the total is a
    scalar subquery over the same aggregated table.
    """
    counts = word_count(tokens_df, word, count)
    total = counts.agg(F.sum(count)).scalar()
    return counts.filter(F.col(count) >= total * F.lit(share))


def top_k(counts: DataFrame, k: int, count: str = "count", word: str = "word",
          rank: str = "rank") -> DataFrame:
    """The ``k`` largest counts, ties by word ascending (code-point order), ranked 1..k.

    ``orderBy().limit()`` plans as a distributed top-k; only ``k`` rows reach
    the final ranking.
    """
    top = counts.orderBy(F.col(count).desc(), F.col(word).asc()).limit(k)
    w = Window.orderBy(F.col(count).desc(), F.col(word).asc())
    return top.select(F.row_number().over(w).cast("int").alias(rank), word, count)
