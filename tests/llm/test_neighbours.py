import numpy as np
import pytest
from pyspark.sql import functions as F

from rillet.llm import neighbours


def exact(ids, vectors, query, k):
    scores = vectors @ vectors[query]
    order = sorted((i for i in range(len(ids)) if i != query), key=lambda i: (-scores[i], ids[i]))[:k]
    return [ids[i] for i in order], [scores[i] for i in order]


def test_odd_vectors_and_ties(spark):
    rng = np.random.default_rng(0)
    good = rng.normal(size=(60, 4)).round(1).astype(np.float32)
    good[10:40] = good[10]                                     # many equal vectors
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(good)]
    odd = [(60, None), (61, []), (62, [0.0] * 4), (63, [1.0, None, 1.0, 1.0]), (64, [float("nan"), 1.0, 1.0, 1.0]),
           (65, [float("inf"), 1.0, 1.0, 1.0]), (66, [9.0, 9.0]), (None, [9.0] * 4), rows[3]]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("score", F.lit(7))
    found = neighbours.nearest_neighbours(df, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()
    for query in (0, 20, 40):
        own = [r for r in found if r.query_id == query]
        ids, scores = exact(range(60), good.astype(np.float64), query, 20)
        assert [r["rank"] for r in own] == list(range(1, 21))
        assert [r.score for r in own] == pytest.approx(scores)
        assert [r.vec_id for r in own] == ids
    assert len(found) == 60
    few = neighbours.nearest_neighbours(df.where("vec_id < 4"), F.col("vec_id") == 0).collect()
    assert len(few) == 3
    assert neighbours.nearest_neighbours(df.limit(0), F.lit(True)).count() == 0


def test_recall_over_many_blocks(spark, sf, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 60)               # a graph of many blocks from few vectors
    table = spark.read.parquet(f"{sf}/embeddings.parquet").orderBy("vec_id").collect()
    ids, vectors = [r.vec_id for r in table], np.array([r.embedding for r in table], np.float64)
    found = neighbours.embedding_neighbours(spark, sf).collect()
    hits = 0
    queries = [i for i, v in enumerate(ids) if v % 20 == 0]
    for q in queries:
        near, _ = exact(ids, vectors, q, 20)
        hits += len({r.vec_id for r in found if r.query_id == ids[q]} & set(near))
    assert len(found) == 20 * len(queries) and hits >= 0.9 * 20 * len(queries)


def test_recall_on_a_table_many_times_larger_than_a_block(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 50)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6000, 64))
    vectors[:3000] = vectors[0] + 0.05 * vectors[:3000]        # half of them lie close together
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    sizes = neighbours.blocks_of(df.withColumnsRenamed({"vec_id": "node", "embedding": "vector"})).groupBy("partition", "code").count()
    assert sizes.agg(F.max("count")).first()[0] <= 50
    found = neighbours.nearest_neighbours(df, F.col("vec_id") % 20 == 0).collect()
    hits = sum(len({r.vec_id for r in found if r.query_id == q} & set(exact(range(6000), vectors.astype(np.float64), q, 20)[0]))
               for q in range(0, 6000, 20))
    assert hits >= 0.97 * len(found) and len(found) == 6000
