import numpy as np
import pytest
from pyspark.sql import functions as F

from rillet.llm.languages import ByteGru, Windows, document_languages, language_of, train_languages, with_language


def test_gradients_match_finite_differences():
    network = ByteGru(["a", "b", "c"], units=4, seed=1)
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    windows, labels = Windows.of([b"hello", b"to", b"x"]), np.array([0, 2, 1])

    def loss():
        found = network.probabilities(network.states(windows))
        return -(np.log(found[np.arange(3), :, labels]) * windows.mask).sum() / windows.mask.sum()

    gradients, rng = network.gradients(windows, labels), np.random.default_rng(0)
    for name, weights in network.weights.items():
        for at in [tuple(rng.integers(s) for s in weights.shape) for _ in range(6)] + ([(0, 104, 1)] if name == "bytes" else []):
            kept = weights[at]
            weights[at] = kept + 1e-3
            above = loss()
            weights[at] = kept - 1e-3
            below = loss()
            weights[at] = kept
            assert (above - below) / 2e-3 == pytest.approx(gradients[name][at], abs=2e-4)


def test_held_out_accuracy(spark, sf):
    truth = spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, sf).join(truth, "doc_id").where("held_out and lang_pred != 'und'")
    right, all_ = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.count("*")).first()
    assert all_ > 200 and right > 0.97


def test_odd_texts(odd_docs, odd_texts):
    rows = {r.doc_id: r for r in with_language(odd_docs, ByteGru(["en", "fr"])).collect()}
    assert len(rows) == len(odd_texts)
    for i, text in enumerate(odd_texts):
        letters = any(c.isalpha() for c in text or "")
        assert (rows[3 * i].lang_pred != "und") == letters and 0 <= rows[3 * i].score <= 1
    assert with_language(odd_docs.limit(0), ByteGru(["en"])).count() == 0


def test_numerals_are_no_letters(spark):
    df = spark.createDataFrame([(1, "½"), (2, "12 ²"), (3, "7 Ⅷ"), (4, "é")], "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in with_language(df, ByteGru(["fr"])).collect()}
    assert found == {1: "und", 2: "und", 3: "und", 4: "fr"}


def test_tables_without_labels(spark, odd_docs, odd_texts):
    """Nothing to learn from: no language is known."""
    for rows in (odd_docs.where("lang is null"), odd_docs.limit(0)):
        network = train_languages(rows)
        assert {(r.lang_pred, r.score) for r in with_language(odd_docs, network).collect()} == {("und", 0.0)}


def test_every_language_is_learned(spark):
    """More labels than a few, each on one text made up for the test."""
    df = spark.createDataFrame([(i, f"word{i} text", f"l{i}") for i in range(1200)], "doc_id long, text string, lang string")
    assert len(train_languages(df, sample_docs=10).languages) == 1200


def test_each_text_is_read_once_however_often_its_language_is_used(spark, odd_docs, capsys):
    found = language_of(spark, ByteGru(["en", "fr"]))(F.col("text"))
    odd_docs.withColumn("found", found).where("found.lang_pred != 'und'").select("doc_id", "found.score").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
