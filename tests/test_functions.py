"""Column functions on small rows built here, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from rillet.functions import (
    parse_access_log,
    parse_id_count,
    tokenize_space,
    tokenize_whitespace,
    utc_clock,
    utc_date_string,
    utc_hhmm,
)
from rillet.functions.parsing import is_uuid_text, status_and_bytes
from rillet.functions.time import floor_millis


def one_column(spark, values, type_name="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_name}")


def test_tokenize_space_keeps_inner_empties_and_drops_trailing(spark):
    df = one_column(spark, [" a  b  ", "", "  ", "it hadoop spark", "a\tb", "x,y"])
    got = [r[0] for r in df.select(tokenize_space("v")).collect()]
    assert got == [["", "a", "", "b"], [""], [], ["it", "hadoop", "spark"], ["a\tb"], ["x,y"]]


def test_tokenize_whitespace_matches_python_split(spark):
    samples = ["  a　b c\td\ne ", "", " \t ", "x y\u001cz", "café café", "a,  b"]
    got = [r[0] for r in one_column(spark, samples).select(tokenize_whitespace("v")).collect()]
    assert got == [s.split() for s in samples]


def test_word_count_of_the_demo_lines(spark):
    lines = one_column(spark, ["it hadoop spark", "it hadoop hive", "hadoop", "spark"])
    counts = dict(lines.select(F.explode(tokenize_space("v")).alias("w")).groupBy("w").count().collect())
    assert counts == {"hadoop": 3, "it": 2, "spark": 2, "hive": 1}


def test_parse_id_count(spark):
    lines = ["9,5", " 9, 5 ", "9,5,extra", "9,", "9;5", "", "x", "1,2147483648", "1,-3", "1,+4", "1,\t4"]
    rows = one_column(spark, lines).select(parse_id_count("v").alias("p")).select("p.*").collect()
    got = [(r["valid"], r["sensor_id"], r["count"]) for r in rows]
    assert got == [
        (True, "9", 5), (True, " 9", 5), (True, "9", 5), (False, None, None), (False, None, None),
        (False, None, None), (False, None, None), (False, None, None), (True, "1", -3), (True, "1", 4),
        (False, None, None),
    ]


def test_time_buckets_render_in_utc(spark):
    ms = int(dt.datetime(2024, 1, 1, 10, 19, 59, tzinfo=dt.timezone.utc).timestamp() * 1000)
    df = spark.createDataFrame([(ms,)], "ms long").select(floor_millis("ms", 600_000).alias("b"), "ms")
    row = df.select(utc_date_string("b", "yy-MM-dd").alias("day"), utc_hhmm("b").alias("hhmm"),
                    utc_clock("ms").alias("clock")).first()
    assert (row.day, row.hhmm, row.clock) == ("24-01-01", "1010", "10:19:59")


def test_access_log_parse(spark):
    # Log lines are made up for the test.
    good = '10.0.0.1 - - [02/Mar/2026:00:00:00 +0000] "GET /shop/item?q=1 HTTP/1.1" 301 48459 "-" "probe/1.0"'
    bad_month = '10.0.0.1 - - [02/Foo/2026:00:00:00 +0000] "GET / HTTP/1.1" 200 1'
    truncated = '10.0.0.1 - - [02/Mar/2026:00:'
    rows = one_column(spark, [good, bad_month, truncated, ""]).select(parse_access_log("v").alias("p")).select("p.*")
    r = rows.collect()
    assert r[0].valid and r[0].client_ip == "10.0.0.1" and r[0].path == "/shop/item"
    assert r[0].status == 301 and r[0].bytes == 48459 and r[0].method == "GET"
    assert r[0].request_time == dt.datetime(2026, 3, 2, 0, 0, 0)
    assert [x.valid for x in r[1:]] == [False, False, False]
    sb = one_column(spark, [good, truncated]).select(status_and_bytes("v").alias("s")).select("s.*").collect()
    assert (sb[0].status, sb[0].bytes, sb[1].status) == (301, 48459, None)


def test_uuid_check(spark):
    values = ["aecf2b9d-4119-4bdf-b498-b4819b3df7c8", "AECF2B9D-4119-4BDF-B498-B4819B3DF7C8", "aecf2b9d-4119",
              "", None, "zecf2b9d-4119-4bdf-b498-b4819b3df7c8"]
    got = [r[0] for r in one_column(spark, values).select(is_uuid_text("v")).collect()]
    assert got == [True, True, False, False, False, False]


def test_access_log_rejects_out_of_range_addresses(spark):
    # Log lines are made up for the test.
    tail = ' - - [02/Mar/2026:00:00:00 +0000] "GET / HTTP/1.1" 200 1'
    lines = ["255.0.10.1" + tail, "256.0.0.1" + tail, "10.0.0.999" + tail, "1.2.3" + tail, "31/Feb"]
    got = [r[0] for r in one_column(spark, lines).select(parse_access_log("v")["valid"]).collect()]
    assert got == [True, False, False, False, False]


def java_space_split(s):
    """Model of Java's String.split(" "): trailing empty pieces are removed."""
    if s == "":
        return [""]
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_tokenize_space_matches_model(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    @settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(st.lists(st.text(alphabet=[" ", "a", "b", "\t", "　", "é"], max_size=12), min_size=1, max_size=30))
    def check(lines):
        got = [r[0] for r in one_column(spark, lines).select(tokenize_space("v")).collect()]
        assert got == [java_space_split(s) for s in lines]

    check()
