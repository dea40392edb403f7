import hashlib
import random

from pyspark.sql import functions as F

from rillet.llm.line_templates import drop_recurring_lines
from rillet.llm.sketches import KEPT_SHARE, compared_fingerprints, containment, likeness, merged, sketch


def lines_of(df):
    return {r.doc_id: r.text for r in df.collect()}


def test_templates_recur_whatever_their_fields(spark):
    """Log lines made up for the test."""
    texts = [(1, "user 17 logged in from 10.0.0.1\nonly here once again"),
             (2, "user 99 logged in from 10.0.0.7\nsecond text of its own"),
             (3, "please write to ann for further help today\nthird text of its own"),
             (4, "please write to bob for further help today\nfourth one, quite alone"),
             (5, "please write to cid for further help today\nok then\nok then"),
             (6, "ok then\nplease write to people you have never met yourself"),
             (7, "twice in one text\ntwice in one text"), (8, None), (9, ""), (None, "only here once again")]
    df = spark.createDataFrame(texts, "doc_id long, text string")
    kept = lines_of(drop_recurring_lines(df, template_docs=2))
    assert kept[1] == texts[0][1] and kept[2] == "second text of its own"
    assert kept[3] == texts[2][1] and kept[4] == "fourth one, quite alone"
    assert kept[5] == "ok then\nok then"
    assert kept[6] == texts[5][1].split("\n")[1] and kept[7] == texts[6][1]  # the same start is not enough
    assert kept[8] is None and kept[9] == "" and kept[None] == "only here once again"


def test_short_and_unspaced_lines_recur(spark):
    """Lines made up for the test."""
    df = spark.createDataFrame([(1, "Read more\n日本語のテキストです\n\none"), (2, "Read more\n日本語のテキストです\n\ntwo")],
                               "doc_id long, text string")
    assert lines_of(drop_recurring_lines(df)) == {1: "Read more\n日本語のテキストです\n\none", 2: "\ntwo"}


def test_each_text_is_cut_once_when_the_rest_is_filtered(spark, capsys):
    df = spark.createDataFrame([(1, "the same line"), (2, "the same line"), (3, "another")], "doc_id long, text string")
    rest = drop_recurring_lines(df).where("length(text) > 0")
    rest.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert lines_of(rest) == {1: "the same line", 3: "another"}


def test_figures_are_no_template(spark):
    """Tables made up for the test."""
    texts = {1: "12 45 7\nRevenue 10 20 30", 2: "2019 3 88\nRevenue 11 21 31", 3: "12 45 7\nRevenue 5 6 7"}
    kept = lines_of(drop_recurring_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), template_docs=2))
    assert kept == texts | {3: "Revenue 5 6 7"}


def test_lines_that_say_something_else_stay(spark):
    """Lines made up for the test: few documents share their templates, so they are no boilerplate."""
    texts = {1: "The court found for the plaintiff Jones on all counts.", 2: "The court found for the plaintiff Smith on all counts.",
             3: "Revenue for 2019 was 52 million after costs.", 4: "Revenue for 2020 was 61 million after costs."}
    assert lines_of(drop_recurring_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))) == texts
    many = {i: f"Page {i} of this book was printed by {name}.\nBody {name}" for i, name in enumerate("ABCDEFGHIJKL")}
    kept = lines_of(drop_recurring_lines(spark.createDataFrame(list(many.items()), "doc_id long, text string")))
    assert kept == {i: many[i] if i == 0 else many[i].split("\n")[1] for i in many}


def test_equal_lines_match_brute_force(spark):
    """Random lines of few words, so that many recur, and none has a template in enough documents."""
    rng = random.Random(6)
    texts = {i: "\n".join(" ".join(rng.choice("abcd") for _ in range(rng.randint(0, 5))) for _ in range(6)) for i in range(60)}
    first = {}
    for i, text in texts.items():
        for line in text.split("\n"):
            first.setdefault(line, i)
    want = {i: "\n".join(x for x in text.split("\n") if not x or first[x] == i) for i, text in texts.items()}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    assert lines_of(drop_recurring_lines(df, template_docs=1000)) == want


def test_passages_recur_within_longer_lines(spark):
    """Sentences made up for the test."""
    passage = [" ".join(f"{'abcdefgh'[i]}{'klmnopqr'[j]}" for j in range(8)) + "." for i in range(8)]
    texts = {1: " ".join(passage), 2: "Now new. " + " ".join(passage) + " An end.", 3: "Some start. " + " ".join(passage[:3]),
             4: "Yet more. " + " ".join(passage[:4]) + "\n" + " ".join(passage[4:]) + " The close."}
    kept = lines_of(drop_recurring_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string")))
    assert kept == {1: texts[1], 2: "Now new. An end.", 3: texts[3], 4: "Yet more.\nThe close."}


def test_threshold_and_columns(spark, odd_docs, odd_texts):
    df = spark.createDataFrame([(i, f"a line that comes back\ntext number {'abc'[i]} alone", i) for i in range(3)],
                               "doc_id long, text string, line_no int")
    assert "comes back" in lines_of(drop_recurring_lines(df, min_docs=4))[2]
    cut = drop_recurring_lines(df, min_docs=3, dropped_col="lost")
    assert cut.columns == ["doc_id", "text", "line_no", "lost"]
    assert [r.lost for r in cut.orderBy("doc_id").collect()] == [0, 1, 1]
    whole = drop_recurring_lines(odd_docs)
    assert whole.columns == odd_docs.columns and whole.count() == len(odd_texts)
    assert drop_recurring_lines(odd_docs.limit(0)).count() == 0


def test_fingerprints_of_edited_texts(spark, odd_docs, odd_texts):
    rows = {r.doc_id: r for r in compared_fingerprints(odd_docs).collect()}
    texts = [t or "" for t in odd_texts]
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        half = len(text) // 2
        edited = text[:len(text) - half] + texts[(i + 1) % len(texts)][:half]
        row = rows[3 * i]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
        assert (row.near_edited == 1) or edited != text
    prints = {}
    for i, text in enumerate(texts):
        assert prints.setdefault(text, rows[3 * i].fingerprint) == rows[3 * i].fingerprint


def test_sketches_merge_and_estimate(spark):
    words = [f"w{i * i % 9973}" for i in range(9000)]
    long, part, other = " ".join(words), " ".join(words[:3000]), " ".join(f"v{i}" for i in range(3000))
    df = spark.createDataFrame([(long, part, other)], "long string, part string, other string")
    made = df.select(*[sketch(F.col(c)).alias(c) for c in df.columns])
    row = made.select(likeness(F.col("long"), F.col("part")).alias("like"), containment(F.col("part"), F.col("long")).alias("inside"),
                      likeness(F.col("part"), F.col("other")).alias("apart"), F.size("long").alias("n"),
                      merged(F.col("long"), F.col("part")).alias("both"), "long").first()
    exact = {tuple(words[i:i + 5]) for i in range(8996)}
    share = len({tuple(words[i:i + 5]) for i in range(2996)}) / len(exact)
    assert abs(row.like - share) < 0.06 and row.inside == 1 and row.apart == 0
    assert abs(row.n / len(exact) - KEPT_SHARE) < 0.02 and row.both == row.long
