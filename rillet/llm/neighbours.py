"""Approximate nearest neighbours by NN-descent and greedy graph search.

The graph links each vector to its nearest known others by inner product.  It starts from
several random partitions of the vectors into blocks, each searched in full.  NN-descent
then brings the neighbours of each vector together: any two of them may be neighbours too.
It goes on until hardly any list of neighbours changes.  A query opens the best vectors it
knows of, looks at their neighbours, and goes on until it has opened all of the best.

Equal vectors are one node of the graph.  All vectors are in the graph.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.common import stored
from rillet.operators.joins import bounded_broadcast
from rillet.tables import table_path

# Neighbours kept per vector, partitions to start from, and vectors in a block of a partition.
DEGREE, PARTITIONS, BLOCK = 24, 8, 8192
# NN-descent ends when a turn replaces less than this share of all neighbours.
SETTLED = 0.005
# The best vectors found for a query, all of which are opened before its search ends.
OPENED = 128

LISTS = "node long, near array<long>, scores array<double>"


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists of numbers as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def lists(nodes, near: list[np.ndarray], scores: list[np.ndarray]) -> list[pa.Array]:
    ends = np.cumsum([0, *map(len, near)]).astype(np.int32)
    flat = (np.concatenate(x) if x else np.zeros(0) for x in (near, scores))
    return [pa.array(nodes, pa.int64()), *(pa.ListArray.from_arrays(pa.array(ends), pa.array(x, t))
                                           for x, t in zip(flat, (pa.int64(), pa.float64())))]


def nearest_in_block(nodes: np.ndarray, vectors: np.ndarray, degree: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``degree`` best others in the block for each vector, and their inner products."""
    keep = min(degree, len(nodes) - 1)
    near, scores = np.zeros((len(nodes), keep), np.int64), np.zeros((len(nodes), keep))
    for at in range(0, len(nodes), 512):
        products = vectors[at:at + 512] @ vectors.T
        rows = np.arange(len(products))
        products[rows, at + rows] = -np.inf
        best = np.argpartition(-products, max(keep - 1, 0), axis=1)[:, :keep]
        near[at:at + 512], scores[at:at + 512] = nodes[best], np.take_along_axis(products, best, 1)
    return near, scores


def _best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best ``DEGREE`` distinct neighbours out of several lists for each node."""
    for batch in batches:
        nears, scores = [], []
        for near, score in zip(batch["near"], batch["scores"]):
            ids, first = np.unique(near.values.flatten().to_numpy(zero_copy_only=False), return_index=True)
            value = score.values.flatten().to_numpy(zero_copy_only=False)[first]
            order = np.lexsort((ids, -value))[:DEGREE]
            nears.append(ids[order])
            scores.append(value[order])
        yield pa.RecordBatch.from_arrays(lists(batch["node"], nears, scores), ["node", "near", "scores"])


def merged(found: DataFrame) -> DataFrame:
    """One list of neighbours per node, from any number of lists of bounded length."""
    return found.groupBy("node").agg(F.collect_list("near").alias("near"), F.collect_list("scores").alias("scores")
                                     ).mapInArrow(_best, LISTS)


def blocks_of(nodes: DataFrame, seed: int = 0) -> DataFrame:
    """The vectors once for each of ``PARTITIONS`` random partitions, with their block in it (``code``).

    A block of more than ``BLOCK`` vectors is cut in two at the median along a random
    direction, until none is left.  Blocks are numbered as in a heap: 1, then 2 and 3.
    """
    spark = nodes.sparkSession
    size = len(nodes.first()["vector"])
    ways, cuts = np.zeros((0, PARTITIONS, size)), np.full((PARTITIONS, 2), np.nan)

    def placed(sent, columns: list[str]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ways, cuts = sent.value
            for batch in batches:
                vectors = matrix(batch["vector"]).astype(np.float64)
                # Vectors that no direction tells apart are told apart by their number.
                shift = (batch["node"].to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(11)) * 2.0**-53
                shift *= 1e-9 * np.abs(vectors).max(axis=1, initial=0)
                for partition in range(PARTITIONS):
                    code = np.ones(batch.num_rows, np.int64)
                    for way in ways[:-1, partition]:
                        cut = cuts[partition, code]
                        code = np.where(np.isnan(cut), code, 2 * code + (vectors @ way + shift > cut))
                    made = {"node": batch["node"], "vector": batch["vector"], "code": pa.array(code),
                            "partition": pa.array(np.full(len(code), partition, np.int32)),
                            "side": pa.array(vectors @ ways[-1, partition] + shift)}
                    yield pa.RecordBatch.from_arrays([made[c] for c in columns], columns)
        return run

    while True:
        # The last direction is the one along which full blocks are cut next.
        ways = np.concatenate([ways, np.random.default_rng((seed, len(ways))).normal(size=(1, PARTITIONS, size))])
        sent = spark.sparkContext.broadcast((ways, cuts))
        full = nodes.mapInArrow(placed(sent, ["partition", "code", "side"]), "partition int, code long, side double").groupBy(
            "partition", "code").agg(F.count("side").alias("n"), F.percentile_approx("side", 0.5, 1000).alias("middle")
                                     ).where(F.col("n") > BLOCK).collect()
        if not full:
            return nodes.mapInArrow(placed(sent, ["node", "vector", "partition", "code"]),
                                    "node long, vector array<float>, partition int, code long")
        cuts = np.concatenate([cuts, np.full_like(cuts, np.nan)], axis=1)
        for row in full:
            cuts[row["partition"], row["code"]] = row["middle"]


def starting_graph(nodes: DataFrame) -> DataFrame:
    """Neighbours within the blocks of random partitions."""
    def search(table: pa.Table) -> pa.Table:
        batch = table.combine_chunks()
        ids, vectors = batch["node"].to_numpy(), matrix(batch["vector"].combine_chunks())
        near, scores = nearest_in_block(ids, vectors.astype(np.float32), DEGREE)
        return pa.Table.from_arrays(lists(ids, list(near), list(scores)), ["node", "near", "scores"])

    return merged(blocks_of(nodes).groupBy("partition", "code").applyInArrow(search, LISTS))


def both_ways(graph: DataFrame) -> DataFrame:
    """What is around each node (``at``): its neighbours, and the nearest ``DEGREE`` of those that have it as one."""
    links = graph.select("node", F.explode(F.arrays_zip("near", "scores")).alias("link")).select(
        "node", F.col("link.near").alias("other"), F.col("link.scores").alias("score"))
    nearest = F.row_number().over(Window.partitionBy("other").orderBy(F.desc("score"), "node"))
    back = links.withColumn("place", nearest).where(F.col("place") <= DEGREE)
    return links.select(F.col("node").alias("at"), F.col("other").alias("node")).union(
        back.select(F.col("other").alias("at"), "node")).distinct()


def descend(graph: DataFrame, nodes: DataFrame) -> DataFrame:
    """One turn of NN-descent: introduce all that is around each node to each other."""
    # What a node already has, so that only better neighbours are passed on.
    known = nodes.join(graph.select("node", F.array_min("scores").alias("worst")), "node")
    met = both_ways(graph).join(known, "node").groupBy("at").agg(F.collect_list(F.struct("node", "vector", "worst")).alias("met"))

    def introduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for group in batch["met"]:
                members = group.values
                ids = members.field("node").to_numpy()
                vectors = matrix(members.field("vector"))
                products = vectors @ vectors.T
                better = products > members.field("worst").to_numpy()[:, None]
                np.fill_diagonal(better, False)
                for i in np.flatnonzero(better.any(axis=1)):
                    out.append((ids[i], ids[better[i]], products[i][better[i]]))
            if out:
                yield pa.RecordBatch.from_arrays(lists(*map(list, zip(*out))), ["node", "near", "scores"])

    return merged(graph.unionByName(met.select("met").mapInArrow(introduce, LISTS)))


def scored(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Inner products in double precision of columns ``a`` and ``b``, as ``score`` beside ``keys`` (longs)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = matrix(batch["a"]).astype(np.float64), matrix(batch["b"]).astype(np.float64)
                yield pa.RecordBatch.from_arrays([*(batch[k] for k in keys), pa.array(np.einsum("ij,ij->i", a, b))],
                                                 [*keys, "score"])

    return pairs.select(*keys, "a", "b").mapInArrow(run, ", ".join(f"{k} long" for k in keys) + ", score double")


def settled_graph(nodes: DataFrame, count: int) -> DataFrame:
    """The starting graph after as many turns of NN-descent as still replace neighbours."""
    graph = stored(starting_graph(nodes), "neighbours")
    while count > BLOCK:                                # up to one block, the graph is complete already
        before = graph.select("node", F.col("near").alias("before"))
        graph = stored(descend(graph, nodes), "neighbours")
        new = graph.join(before, "node").agg(F.sum(F.size(F.array_except("near", "before")))).first()[0]
        if new < SETTLED * DEGREE * count:
            break
    return graph


def greedy_search(queries: DataFrame, graph: DataFrame, nodes: DataFrame) -> DataFrame:
    """The best nodes found for each query node (``query``) by following the graph: ``query``, ``node``, ``score``.

    Each step opens those of the best ``OPENED`` that are not open yet.  It ends when no query has any.
    """
    of_query = stored(queries.join(nodes, F.col("query") == F.col("node")).select("query", F.col("vector").alias("a")), "neighbours")
    known = stored(graph.join(queries, F.col("query") == F.col("node")).select(
        "query", F.explode(F.arrays_zip("near", "scores")).alias("link")).select(
        "query", F.col("link.near").alias("node"), F.col("link.scores").alias("score"), F.lit(False).alias("opened")), "neighbours")
    links = stored(both_ways(graph).withColumnRenamed("node", "next"), "neighbours")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    while not known.where(~F.col("opened")).isEmpty():
        seen = known.where(~F.col("opened")).join(links, F.col("node") == F.col("at")).select("query", F.col("next").alias("node")).where(
            "node != query").distinct().join(known.select("query", "node"), ["query", "node"], "left_anti")
        found = scored(seen.join(nodes.withColumnRenamed("vector", "b"), "node").join(of_query, "query"), ["query", "node"])
        known = stored(known.withColumn("opened", F.lit(True)).unionByName(found.withColumn("opened", F.lit(False))).withColumn(
            "place", F.row_number().over(best)).where(F.col("place") <= OPENED).drop("place"), "neighbours")
    return known.select("query", "node", "score")


def usable(vector: Column) -> Column:
    """Whether a vector has numbers, all finite, and not all zero."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                      & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``k`` (up to ``DEGREE``) nearest other rows by inner product for each row that satisfies ``is_query``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, nearest first, ties to
    the smaller id; all other rows if there are fewer.  Vectors that are null, zero, or hold
    a null or a number that is not finite take no part, nor do rows without an id and
    vectors of another length than most.  Of rows with equal ids and vectors one counts.
    """
    if k > DEGREE:
        raise ValueError(f"k may be {DEGREE} at most")
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<float>").alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("asks")).where(F.col("vec_id").isNotNull() & usable(F.col("vector")))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.where(F.size("vector") == (sizes["size"] if sizes else 0)).distinct()
    first = rows.groupBy("vector").agg(F.min("vec_id").alias("node"))
    rows = stored(rows.join(first, "vector"), "neighbours")
    nodes = stored(rows.where("vec_id = node").select("node", "vector"), "neighbours")
    count = nodes.count()
    if not count:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))

    graph = settled_graph(nodes, count)
    queries = stored(rows.where("asks").select(F.col("node").alias("query")).distinct(), "neighbours")
    found = greedy_search(queries, graph, nodes).select("query", "node").union(queries.select("query", F.col("query").alias("node")))

    # Of rows with equal vectors, no more than the first k + 1 can be among the nearest.
    copy = F.row_number().over(Window.partitionBy("node").orderBy("vec_id"))
    copies = rows.withColumn("copy", copy).where(F.col("copy") <= k + 1).select("node", "vec_id")
    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    exact = scored(found.join(nodes.withColumnRenamed("vector", "b"), "node").join(
        nodes.select(F.col("node").alias("query"), F.col("vector").alias("a")), "query"), ["query", "node"])
    of_node = exact.join(copies, "node").withColumn("place", best).where(F.col("place") <= k + 1)
    asking = rows.where("asks").select(F.col("vec_id").alias("query_id"), F.col("node").alias("query"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return asking.join(of_node, "query").where("vec_id != query_id").withColumn("rank", rank).where(
        F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest others of every twentieth embedding, out of all embeddings."""
    return nearest_neighbours(spark.read.parquet(table_path(base_dir, "embeddings")), F.col("vec_id") % 20 == 0)
