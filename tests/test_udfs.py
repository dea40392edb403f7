"""User functions: per-group folds in arrival order, flat maps and scalar maps, on rows built here."""

import pandas as pd
from pyspark.sql import functions as F

from rillet.operators.udfs import apply_in_order, flat_map, scalar_function


def test_group_fold_sees_records_in_order_across_batches(spark):
    rows = [(i, ["a", "b", "hot", "hot", None][i % 5], (i * 13) % 17) for i in range(60)]
    df = spark.createDataFrame(rows, "seq long, k string, v long").repartition(3)

    def fold(pdf: pd.DataFrame) -> dict:
        return {"k": pdf["k"].iat[0], "seqs": ",".join(str(s) for s in pdf["seq"]), "last": int(pdf["v"].iat[-1])}

    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")   # groups straddle batches
    try:
        got = apply_in_order(df, ["k"], ["seq"], fold, "k string, seqs string, last long").collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)
    expected = {}
    for s, k, v in sorted(rows):
        expected.setdefault(k, []).append((s, v))
    assert {r.k: (r.seqs, r["last"]) for r in got} == {
        k: (",".join(str(s) for s, _ in vs), vs[-1][1]) for k, vs in expected.items()}


def test_fold_over_lists_sees_whole_groups_without_a_data_frame_each(spark):
    big = 2**60 + 1     # not exact as a float, which a null beside it must not make of it
    rows = [(i, ["a", "b", "hot", "hot", None][i % 5], big + i if i % 3 else None) for i in range(60)]
    df = spark.createDataFrame(rows, "seq long, k string, v long").repartition(3)
    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")   # groups straddle batches
    try:
        got = apply_in_order(df, ["k"], ["seq"], lambda g: {"k": g["k"][0], "seqs": g["seq"], "vs": g["v"]},
                             "k string, seqs array<long>, vs array<long>", lists=True).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)
    assert len(got) == 4
    assert {r.k: list(zip(r.seqs, r.vs)) for r in got} == {
        k: [(s, v) for s, key, v in rows if key == k] for k in ("a", "b", "hot", None)}


def test_flat_map_and_scalar_map(spark):
    df = spark.createDataFrame([("a b c",), ("",), ("x",)], "line string")

    def pairs(record):
        words = record["line"].split()
        for i in range(len(words) - 1):
            yield {"first": words[i], "second": words[i + 1]}

    got = sorted(tuple(r) for r in flat_map(df, pairs, "first string, second string").collect())
    assert got == [("a", "b"), ("b", "c")]
    upper = scalar_function(lambda s: s.str.upper(), "string")
    assert [r[0] for r in df.select(upper(F.col("line"))).collect()] == ["A B C", "", "X"]


def test_table_function_in_sql(spark):
    from rillet.operators.udfs import register_table_function

    def adjacent_pairs(line):
        words = (line or "").split()
        for a, b in zip(words, words[1:]):
            yield a, b

    register_table_function(spark, "adjacent_pairs", adjacent_pairs, "first string, second string")
    spark.createDataFrame([(1, "a b c"), (2, ""), (3, None)], "id int, line string").createOrReplaceTempView("lines")
    got = spark.sql("SELECT l.id, p.first, p.second FROM lines l, LATERAL adjacent_pairs(l.line) p").collect()
    assert sorted(tuple(r) for r in got) == [(1, "a", "b"), (1, "b", "c")]
