"""Connected components of a graph given as pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest id reachable from each id in ``edges`` (``a``, ``b``: long), itself included.

    Returns ``node`` and ``component``, one row per id that has an edge to another id.
    Pairs may stand in either direction, repeat, or join an id to itself; pairs with a
    null are ignored.

    Each turn links every id's larger neighbours to its smallest one, then does the same
    with its smaller neighbours, until every id is linked to the smallest of its component
    alone.  The number of turns grows with the logarithm of the longest path.  Turns are
    kept in the shared folder, and an id with very many neighbours is only ever joined to
    one row.
    """
    now = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                 "components")
    before = None
    while (state := tuple(now.agg(F.count("a"), F.expr("bit_xor(xxhash64(a, b))")).first())) != before:
        before = state
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        down = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lowest = down.groupBy("a").agg(F.min("b").alias("low"))
        up = down.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        now = stored(up.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(), "components")
    roots = now.select("b").distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select(F.col("b").alias("node"), F.col("b").alias("component")))
