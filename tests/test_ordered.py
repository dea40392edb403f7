"""Ordered operators against record-at-a-time models, on rows built here (hot key included)."""

import collections

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rillet.operators.changelog import retract_changelog
from rillet.operators.lateness import lateness_classes
from rillet.operators.ordered import Running, running_aggregates
from rillet.operators.windows import count_window_sliding, count_window_tumbling, keyed_sessions

ROWS = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b", "c "]),
              st.one_of(st.none(), st.integers(-5, 20))),
    min_size=1, max_size=60)


def model_running(rows):
    """Per record: running sum, running max (inclusive), earlier max, earlier count; nulls skipped."""
    out, state = [], {}
    for seq, (key, value) in enumerate(rows):
        s = state.setdefault(key, {"sum": None, "max": None, "n": 0})
        prior_max, before = s["max"], s["n"]
        if value is not None:
            s["sum"] = value if s["sum"] is None else s["sum"] + value
            s["max"] = value if s["max"] is None else max(s["max"], value)
        s["n"] += 1
        out.append((seq * 7, key, s["sum"], s["max"], prior_max, before))
    return sorted(out)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, chunks=st.integers(1, 5))
def test_running_aggregates_match_model(spark, rows, chunks):
    df = spark.createDataFrame([(i * 7, k, v) for i, (k, v) in enumerate(rows)], "seq long, k string, v long")
    got = running_aggregates(df, ["k"], ["seq"], [
        Running("s", "sum", "v"), Running("m", "max", "v"),
        Running("pm", "max", "v", inclusive=False), Running("n", "count", None, inclusive=False),
    ], num_chunks=chunks).select("seq", "k", "s", "m", "pm", "n").collect()
    assert sorted(tuple(r) for r in got) == model_running(rows)


def test_running_dedupes_exact_copies(spark):
    rows = [(1, "a", 5), (1, "a", 5), (2, "a", 1), (3, "a", None), (3, "a", None)]
    df = spark.createDataFrame(rows, "seq long, k string, v long")
    got = running_aggregates(df, ["k"], ["seq"], [Running("s", "sum", "v")], dedupe_on=["seq"], num_chunks=2)
    assert sorted(tuple(r) for r in got.select("seq", "s").collect()) == [(1, 5), (2, 6), (3, 6)]


def model_changelog(rows):
    out, cur = [], {}
    for seq, (w, f) in enumerate(rows):
        new = w not in cur
        prev = cur.get(w)
        now = prev if f is None else (f if prev is None else prev + f)
        cur[w] = now
        if new:
            out.append((seq, True, w, now))
        elif now != prev:
            out.extend([(seq, False, w, prev), (seq, True, w, now)])
    return sorted(out, key=lambda r: (r[0], r[1], r[2]))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_retract_changelog_matches_model(spark, rows):
    df = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(rows)], "seq long, word string, frequency long")
    got = retract_changelog(df, "word", "seq", "frequency").collect()
    assert sorted((tuple(r) for r in got), key=lambda r: (r[0], r[1], r[2])) == model_changelog(rows)


def test_changelog_demo(spark):
    df = spark.createDataFrame([(0, "Hello", 1), (1, "World", 1), (2, "Hello", 1)],
                               "seq long, word string, frequency long")
    got = sorted(tuple(r) for r in retract_changelog(df, "word", "seq", "frequency").collect())
    assert got == [(0, True, "Hello", 1), (1, True, "World", 1), (2, False, "Hello", 1), (2, True, "Hello", 2)]


def test_count_windows_demo(spark):
    tumbling = spark.createDataFrame([(i, k, 1) for i, k in enumerate(["1", "1", "1", "1", "2", "1"])],
                                     "seq long, k string, c int")
    got = [tuple(r) for r in count_window_tumbling(tumbling, "k", "seq", "c", 5, num_chunks=2).collect()]
    assert got == [("1", 1, 5, 5)]
    sliding = spark.createDataFrame([(i, k, 1) for i, k in enumerate(["1", "1", "2", "1", "2", "3", "4"])],
                                    "seq long, k string, c int")
    got = [tuple(r) for r in count_window_sliding(sliding, "k", "seq", "c", 5, 3, num_chunks=3).collect()]
    assert got == [(3, "1", 3, 3)]


def test_count_window_sliding_values_one_to_twelve(spark):
    df = spark.createDataFrame([(i, "k", i) for i in range(1, 13)], "seq long, k string, c int")
    got = sorted(r.total_count for r in count_window_sliding(df, "k", "seq", "c", 5, 3, num_chunks=4).collect())
    assert got == [6, 20, 35, 50]


def model_sessions(times, gap):
    out, start, last, n = [], None, None, 0
    for t in sorted(times):
        if start is None or t - last > gap:
            if start is not None:
                out.append((start, last + gap, n))
            start, n = t, 0
        last, n = t, n + 1
    out.append((start, last + gap, n))
    return out


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(gaps=st.lists(st.sampled_from([0, 1, 5, 10, 10, 11, 30]), min_size=1, max_size=40),
       chunks=st.integers(1, 6))
def test_sessions_match_model(spark, gaps, chunks):
    times, t = [], 0
    for g in gaps:
        t += g
        times.append(t)
    df = spark.createDataFrame([(i, "s", pd.Timestamp(x, unit="s").to_pydatetime(), 1) for i, x in enumerate(times)],
                               "seq long, k string, t timestamp, c int")
    got = keyed_sessions(df, "k", "t", 10, "c", num_chunks=chunks).collect()
    got = sorted((int(r.session_start.timestamp()), int(r.session_end.timestamp()), r.readings) for r in got)
    assert got == model_sessions(times, 10)


def test_lateness_demo_table(spark):
    rows = [(0, 1000, 1), (1, 9000, 2), (2, 2000, 4), (3, 12000, 8), (4, 13000, 16), (5, 3000, 32), (6, 6000, 64)]
    df = spark.createDataFrame([(s, 1, t, m) for s, t, m in rows], "seq long, user_id int, t long, money int")
    got = lateness_classes(df, "t", 5000, 3000, 3000, num_chunks=3).select("seq", "watermark", "class").collect()
    assert sorted(tuple(r) for r in got) == [
        (0, None, "on_time"), (1, -2001, "on_time"), (2, 5999, "allowed"), (3, 5999, "on_time"),
        (4, 8999, "on_time"), (5, 9999, "too_late"), (6, 9999, "allowed")]


def test_many_chunks_split_quantile_ranges(spark):
    from pyspark.sql import functions as F

    from rillet.operators.ordered import CHUNK, plan_chunks, with_chunks

    rows = [(i * 3 + (i % 7), "hot" if i % 3 else f"k{i % 5}", i % 11) for i in range(900)]
    df = spark.createDataFrame(rows, "seq long, k string, v long")
    plan = plan_chunks(df, F.col("seq"), num_chunks=700)
    assert plan.parts > 1 and plan.chunks >= 700
    chunks = [r[CHUNK] for r in with_chunks(df, F.col("seq"), 700).orderBy("seq").collect()]
    assert chunks == sorted(chunks) and len(set(chunks)) > 256
    got = running_aggregates(df, ["k"], ["seq"], [Running("s", "sum", "v")], num_chunks=700)
    expected, totals = [], {}
    for seq, k, v in sorted(rows):
        totals[k] = totals.get(k, 0) + v
        expected.append((seq, k, totals[k]))
    assert sorted(tuple(r) for r in got.select("seq", "k", "s").collect()) == expected


def model_lateness(times, window, delay, lateness):
    """Record-at-a-time watermark and class, as a bounded-disorder generator would assign them."""
    out, high = [], None
    for seq, t in enumerate(times):
        wm = None if high is None else high - delay - 1
        end = (t // window) * window + window
        if wm is None or wm < end - 1:
            cls = "on_time"
        elif wm < end - 1 + lateness:
            cls = "allowed"
        else:
            cls = "too_late"
        out.append((seq, wm, cls))
        high = t if high is None else max(high, t)
    return out


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(times=st.lists(st.integers(0, 40_000), min_size=1, max_size=50), chunks=st.integers(1, 5))
def test_lateness_classes_match_model(spark, times, chunks):
    df = spark.createDataFrame([(i, 1, t) for i, t in enumerate(times)], "seq long, user_id int, t long")
    got = lateness_classes(df, "t", 5000, 3000, 3000, num_chunks=chunks).select("seq", "watermark", "class")
    assert sorted(tuple(r) for r in got.collect()) == model_lateness(times, 5000, 3000, 3000)


def model_count_windows(rows, size, slide):
    out, seen = [], {}
    for seq, (key, value) in enumerate(rows):
        vals = seen.setdefault(key, [])
        vals.append(value)
        if len(vals) % slide == 0:
            last = vals[-size:]
            out.append((seq, key, len(last), sum(last)))
    return sorted(out)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.sampled_from(["hot", "hot", "a", "b"]), st.integers(0, 20)), min_size=1, max_size=60),
       chunks=st.integers(1, 5))
def test_count_windows_match_model(spark, rows, chunks):
    df = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(rows)], "seq long, k string, c long")
    sliding = count_window_sliding(df, "k", "seq", "c", 5, 3, num_chunks=chunks).collect()
    assert sorted(tuple(r) for r in sliding) == model_count_windows(rows, 5, 3)
    tumbling = count_window_tumbling(df, "k", "seq", "c", 5, num_chunks=chunks).collect()
    full_groups = model_count_windows(rows, 5, 5)   # (seq of the 5th reading, key, 5, total)
    assert sorted((r.k, r.last_seq, r.total_count) for r in tumbling) == \
        sorted((key, seq, total) for seq, key, _, total in full_groups)
    per_key = collections.Counter(r.k for r in tumbling)
    assert all(sorted(r.group_no for r in tumbling if r.k == k) == list(range(1, n + 1)) for k, n in per_key.items())
