import random
import re

import numpy as np
import pytest
from conftest import made_up_prose
from pyspark.sql import functions as F

from rillet.llm import near_duplicates as nd
from rillet.llm.components import connected_components


def shingle_set(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def groups(texts, part, whole=100):
    """Every pair compared: the smallest number reachable from each text, over whole sets."""
    sets = [shingle_set(t) for t in texts]
    of = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and whole * len(a & sets[j]) >= part * len(a | sets[j]):
                low, high = sorted((of[i], of[j]))
                of = [low if x == high else x for x in of]
    return of, [len(s) for s in sets]


@pytest.fixture(scope="module")
def copies():
    """Made up for the test: exact copies, and copies with more and more words changed."""
    rng, texts = random.Random(2), []
    for _ in range(6):
        base = made_up_prose(rng, 150).split()
        for changed in (0, 0, 1, 2, 2, 3, 4, 5, 8):
            words = list(base)
            for at in rng.sample(range(150), changed):
                words[at] = made_up_prose(rng, 1) + "x"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("task_shingles", [2_000_000, 300])
def test_groups_equal_all_pairs(spark, copies, odd_texts, monkeypatch, task_shingles):
    monkeypatch.setattr(nd, "TASK_SHINGLES", task_shingles)      # 300: neighbourhoods span several tasks
    texts = copies + odd_texts
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("kept", F.lit("extra"))
    found = {r.doc_id: r for r in nd.near_duplicates(df, part=85).collect()}
    of, sizes = groups(texts, 85)
    assert [found[i].component_id for i in range(len(texts))] == of
    assert [found[i].n_shingles for i in range(len(texts))] == sizes
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())
    assert len(set(of)) < len(texts) - 20


def test_rows_without_id_and_repeated_rows(spark):
    text = "one two three four five six seven"
    df = spark.createDataFrame([(None, text), (4, text), (4, text), (2, text), (None, None)], "doc_id long, text string")
    rows = sorted((r.doc_id or -1, r.component_id, r.kept) for r in nd.near_duplicates(df).collect())
    assert rows == [(-1, None, True), (-1, None, True), (2, 2, True), (4, 2, False), (4, 2, False)]
    assert nd.near_duplicates(df.limit(0)).count() == 0


def test_circulant_signature_estimates_similarity():
    rng, minhash = np.random.default_rng(0), nd.CirculantMinHash(bands=64, rows=8)
    for share in (0.2, 0.5, 0.9):
        all_ = rng.integers(1 << 62, size=1000, dtype=np.uint64)
        cut = int(500 * (1 - share))
        a, b = all_[:500 + cut], all_[cut * 2 and cut:]
        same = np.intersect1d(a, b).size / np.union1d(a, b).size
        assert abs((minhash.signature(a) == minhash.signature(b)).mean() - same) < 0.08


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(500, x) for x in range(501, 540)] + [(7, 7), (9, 8), (8, 9), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 500 for i in range(500, 540)}, 8: 8, 9: 8}
