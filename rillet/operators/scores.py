"""Scores of rows against all others, from their place in the order of a value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.operators.ordered import Running, running_aggregates
from rillet.session import checkpoint_root


def with_scores(df: DataFrame, scores: dict[str, str], groups: int = 5) -> DataFrame:
    """Score each row from 1 to ``groups`` for each of the columns named by ``scores`` (score -> integer column).

    A score is ``1 + floor(groups * b / n)``, with ``n`` rows in all and ``b`` of them strictly smaller in that column;
    so equal values score alike.  The columns must not be null.

    Rows are counted per value, and a running sum over these counts tells where each score starts.  Only those limits,
    at most ``groups`` per column, reach Spark's driver; the rows themselves are neither sorted nor joined.
    """
    checkpoint_root(df.sparkSession)
    df = df.checkpoint()
    total = df.count()
    values = df.select(F.inline(F.array(*[
        F.struct(F.lit(score).alias("score"), F.col(column).cast("long").alias("value")) for score, column in scores.items()])))
    counts = values.groupBy("score", "value").agg(F.count(F.lit(1)).alias("rows"))
    below = running_aggregates(counts, ["score"], ["value"], [Running("below", "sum", "rows", inclusive=False)])
    group = (1 + F.floor(groups * F.coalesce("below", F.lit(0)) / F.lit(max(total, 1)))).cast("int")
    limits = below.groupBy("score", group.alias("group")).agg(F.min("value").alias("start")).collect()
    for score, column in scores.items():
        points = F.lit(1)
        for limit in sorted((r for r in limits if r["score"] == score), key=lambda r: r["group"]):
            points = F.when(F.col(column) >= limit["start"], F.lit(limit["group"])).otherwise(points)
        df = df.withColumn(score, points)
    return df
