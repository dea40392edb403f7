"""Scores, slot series, periods and random placement, against plain versions on rows made up for the tests."""

import collections
import datetime as dt
import json
import os
import random

from rillet.operators.partitioning import partition_random
from rillet.operators.scores import with_scores
from rillet.operators.series import slot_series, value_periods
from rillet.plans import orders, text
from rillet.streaming.polls import PolledTable
from rillet.tables import SCHEMAS

START = dt.datetime(2026, 3, 2)


def test_scores_count_smaller_values(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([1, 1, 1, 2, 7]), rng.randint(-2**62, 2**62)) for i in range(137)]
    found = with_scores(spark.createDataFrame(rows, "id long, a long, b long"), {"few": "a", "many": "b"}).collect()
    for i, a, b, few, many in found:
        assert few == 1 + 5 * sum(r[1] < a for r in rows) // len(rows)
        assert many == 1 + 5 * sum(r[2] < b for r in rows) // len(rows)
    assert len(found) == len(rows)
    assert with_scores(spark.createDataFrame([], "a long"), {"few": "a"}).collect() == []


def test_slots_have_no_gaps(spark):
    rows = [("a", START + dt.timedelta(minutes=m), m) for m in (1, 2, 31, 32, 61)] + [("b", dt.datetime(1969, 12, 31, 23, 59, 59), -5)]
    found = slot_series(spark.createDataFrame(rows, "k string, t timestamp, v int"), "k", "t", "v", 300, 3).collect()
    a = sorted((r.slot_start, r.readings, r.total, r.average) for r in found if r.k == "a")
    assert [r[0] for r in a] == [START + dt.timedelta(minutes=5 * i) for i in range(13)]
    assert [r[1] for r in a] == [2, 0, 0, 0, 0, 0, 2, 0, 0, 0, 0, 0, 1]
    assert [r[3] for r in a[:4]] == [3, 1.5, 1, 0] and a[8][3] == 21
    assert [tuple(r)[1:] for r in found if r.k == "b"] == [(dt.datetime(1969, 12, 31, 23, 55), 1, -5, -5.0)]


def plain_periods(readings):
    """``readings``: (key, time) -> value."""
    out = []
    for (key, at), value in sorted(readings.items()):
        if out and out[-1][0] == key:
            if out[-1][1] == value:
                continue
            out[-1] = (*out[-1][:3], at)
        out.append((key, value, at, None))
    return out


def test_periods_across_stretches(spark):
    rng = random.Random(5)
    readings = {(rng.choice([1, 1, 1, 2]), START + dt.timedelta(seconds=rng.randint(0, 500))): rng.choice("xxy") for _ in range(300)}
    readings[3, START] = "x"
    df = spark.createDataFrame([(*k, v) for k, v in readings.items()], "k long, t timestamp, v string")
    assert sorted(map(tuple, value_periods(df, ["k"], "t", "v", num_chunks=7).collect()), key=lambda r: (r[0], r[2])) == plain_periods(readings)


def test_random_placement_is_even_and_repeatable(spark, sf):
    rows = orders.order_random_spread(spark, sf).selectExpr("*", "spark_partition_id() AS held").collect()
    assert all(r.partition == r.held for r in rows)
    assert len(rows) == spark.read.parquet(f"{sf}/order_events.parquet").count()
    for picked in ({r.seq: r.partition for r in rows}, {r.seq: r.partition for r in rows if r.user_id == 1}):
        sizes = collections.Counter(picked.values())
        assert all(abs(sizes[p] - len(picked) / 8) <= 2 * len(picked) ** 0.5 + 1 for p in range(8))
    df = spark.range(1000)
    again = partition_random(df.repartition(5), 4, "id").collect()
    assert sorted(partition_random(df, 4, "id").collect()) == sorted(again)


def test_keywords_skip_what_every_file_holds(spark):
    rows = [("a", 1, "the cat the cat"), ("a", 2, None), ("b", 1, "the dog ant"), ("c", 1, " ")]
    found = text.file_keywords(spark.createDataFrame(rows, SCHEMAS["text_lines"]), k=2).collect()
    assert sorted((r.file_path, r.rank, r.word, r.occurrences, r.score) for r in found) == [
        ("a", 1, "cat", 2, 2.197225), ("a", 2, "the", 2, 0.81093), ("b", 1, "ant", 1, 1.098612), ("b", 2, "dog", 1, 1.098612)]


def test_polls_become_a_feed_of_changes(spark, scratch_dir):
    """The copy equals the last poll, also when each poll comes from a new start."""
    polls = [{1: ("a", None), 2: ("b", 5)}, {1: ("a", None), 2: ("b", None), 3: (None, 1)}, {}, {2: ("b", None)}]
    for number, rows in enumerate(polls, 1):
        now = spark.createDataFrame([(i, *v) for i, v in rows.items()], "id long, name string, age int")
        assert PolledTable(spark, scratch_dir, "id").poll(now) == number
        assert {r.id: (r.name, r.age) for r in PolledTable(spark, scratch_dir, "id").rows().collect()} == rows
    feed = PolledTable(spark, scratch_dir, "id").feed().select("poll_id", "id", "change", "name", "age").collect()
    assert sorted(map(tuple, feed), key=lambda r: r[:2]) == [
        (1, 1, "insert", "a", None), (1, 2, "insert", "b", 5), (2, 2, "update", "b", None), (2, 3, "insert", None, 1),
        (3, 1, "delete", "a", None), (3, 2, "delete", "b", None), (3, 3, "delete", None, 1), (4, 2, "insert", "b", None)]
