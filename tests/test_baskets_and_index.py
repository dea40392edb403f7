"""Pairs of items in groups of any size, and a word index that is searched in part."""

import collections
import itertools
import os
import random

from rillet.operators.pairs import count_pairs
from rillet.plans.products import product_recommendations
from rillet.plans.text import find_word, write_word_index


def test_pairs_match_brute_force_when_a_group_is_cut_into_blocks(spark):
    rng = random.Random(3)
    groups = {g: sorted({f"p{rng.randint(0, 60)}" for _ in range(n)}) for g, n in enumerate((1, 2, 5, 40, 200))}
    want = collections.Counter(pair for items in groups.values() for pair in itertools.combinations(items, 2))
    df = spark.createDataFrame([(g, i) for g, items in groups.items() for i in items], "g int, i string")
    for block in (7, 1000):
        found = {(r.item_a, r.item_b): r.together for r in count_pairs(df, "g", "i", block).collect()}
        assert found == want


def test_search_reads_a_small_part_of_the_index(spark, scratch_dir):
    rng = random.Random(3)
    texts = [(f"/f{i % 9}", i, " ".join(f"w{int(rng.paretovariate(0.5))}" for _ in range(8)) + " the the") for i in range(400)]
    path = os.path.join(scratch_dir, "index")
    write_word_index(spark.createDataFrame(texts, "file_path string, line_no int, value string"), path)
    found = {r.file_path: (r.occurrences, r.line_nos) for r in find_word(spark, path, "the").collect()}
    assert found == {f"/f{k}": (2 * len(range(k, 400, 9)), list(range(k, 400, 9))) for k in range(9)}
    search = find_word(spark, path, "w1")
    assert search.count() == 9 and find_word(spark, path, "nowhere").count() == 0
    search.collect()
    plan = search._jdf.queryExecution().executedPlan()
    files = sum(len([f for f in names if f.endswith(".parquet")]) for _, _, names in os.walk(path))
    assert plan.collectLeaves().head().metrics().apply("numFiles").value() <= files / 4


def test_offers_are_not_shuffled_before_they_are_summed(spark, scratch_dir):
    rows = [(i, "a", i % 40, f"p{i * i % 23}", 1) for i in range(400)]
    (spark.createDataFrame(rows, "seq long, channel string, user_id long, product string, amount int")
     .write.parquet(f"{scratch_dir}/product_orders.parquet"))
    found = product_recommendations(spark, scratch_dir)
    assert found.count() > 0
    after_the_join = found._jdf.queryExecution().executedPlan().toString().split("BroadcastHashJoin")[0]
    assert "sum(likeness" in after_the_join and "Exchange" not in after_the_join
