"""Approximate answers stay within their bounds; placement invariants hold."""

import collections

import duckdb
from pyspark.sql import functions as F

from rillet.operators.partitioning import partition_by_key, partition_custom, rebalance, replicate_to_shards
from rillet.operators.routing import route_by_tag, union_all_checked
from rillet.plans import orders, text


def exact(sql, base):
    con = duckdb.connect()
    for t in ("order_events", "text_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con.execute(sql).fetchall()


def test_distinct_users_within_bounds(spark, sf):
    got = {r.window_start: (r.orders, r.users) for r in orders.order_distinct_users_approx(spark, sf).collect()}
    truth = exact("""SELECT make_timestamp(CAST(floor(event_time / 60000) AS BIGINT) * 60000000) AS w,
                            count(DISTINCT seq), count(DISTINCT user_id)
                     FROM order_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY w""", sf)
    assert len(got) == len(truth)
    for w, n, u in truth:
        assert got[w][0] == n
        assert got[w][1] >= 1 and abs(got[w][1] - u) <= 0.10 * u


def test_money_quantiles_within_rank_bounds(spark, sf):
    got = {r.window_start: r for r in orders.order_money_quantiles_approx(spark, sf).collect()}
    rows = exact("""SELECT make_timestamp(CAST(floor(event_time / 60000) AS BIGINT) * 60000000) AS w,
                           list(money ORDER BY money)
                    FROM (SELECT DISTINCT * FROM order_events) WHERE event_time IS NOT NULL AND money IS NOT NULL
                    GROUP BY w""", sf)
    import math

    for w, values in rows:
        n = len(values)
        assert got[w].orders == n
        for q, v in ((0.5, got[w].p50), (0.95, got[w].p95)):
            lo = values[max(1, math.floor((q - 0.01) * n)) - 1]
            hi = values[min(n, math.ceil((q + 0.01) * n)) - 1]
            assert lo <= v <= hi


def test_distinct_words_and_heavy_hitters(spark, sf):
    words = {r.folder: (r.lines, r.words) for r in text.distinct_words_approx(spark, sf).collect()}
    truth = exact(f"""SELECT regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS folder, count(DISTINCT line_no || file_path),
                             count(DISTINCT w)
                      FROM (SELECT file_path, line_no, unnest(CASE WHEN len(t) = 0 THEN [NULL] ELSE t END) AS w
                            FROM (SELECT *, {text._WS_TOKENS} AS t FROM text_lines)) GROUP BY folder""", sf)
    for folder, lines, distinct in truth:
        assert words[folder][0] == lines and abs(words[folder][1] - distinct) <= 0.05 * distinct
    hitters = {r.word: r["count"] for r in text.heavy_hitter_words_approx(spark, sf).collect()}
    counts = dict(exact(f"SELECT w, count(*) FROM (SELECT unnest({text._WS_TOKENS}) AS w FROM text_lines) GROUP BY w",
                        sf))
    total = sum(counts.values())
    must = {w for w, c in counts.items() if c >= 0.001 * total}
    assert must <= set(hitters)
    for w, c in hitters.items():
        assert counts[w] >= 0.0005 * total and counts[w] <= c <= counts[w] + 0.0005 * total


def test_partition_placement(spark):
    df = spark.createDataFrame([(i, i % 13) for i in range(500)], "seq long, user_id long")
    custom = partition_custom(df, F.pmod("user_id", F.lit(8)).cast("int"), 8)
    placed = custom.select("user_id", F.spark_partition_id().alias("p")).collect()
    assert all(r.p == r.user_id % 8 for r in placed) and len(placed) == 500
    keyed = partition_by_key(df, ["user_id"], 4).select("user_id", F.spark_partition_id().alias("p"))
    assert keyed.groupBy("user_id").agg(F.countDistinct("p").alias("n")).filter("n > 1").count() == 0
    skewed = spark.range(0, 39, 1, numPartitions=1)   # every row in one partition
    sizes = rebalance(skewed, 4).groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) == 4 and max(r["count"] for r in sizes) - min(r["count"] for r in sizes) <= 1


def test_replicate_and_route(spark):
    df = spark.createDataFrame([(i, f"s{i}") for i in range(10)], "id long, name string")
    copies = replicate_to_shards(df, 4).select("shard", "id", F.spark_partition_id().alias("p")).collect()
    assert len(copies) == 40 and all(r.shard == r.p for r in copies)
    assert collections.Counter(r.shard for r in copies) == {0: 10, 1: 10, 2: 10, 3: 10}
    nums = spark.createDataFrame([(i,) for i in range(1, 11)], "v int")
    out = route_by_tag(nums, F.when(F.col("v") % 2 == 0, "even").otherwise("odd"), ["odd", "even"])
    assert out["main"].count() == 0
    assert sorted(r.v for r in out["odd"].collect()) == [1, 3, 5, 7, 9]
    assert sorted(r.v for r in out["even"].collect()) == [2, 4, 6, 8, 10]
    try:
        union_all_checked(nums, nums.select(F.col("v").cast("long")))
        raise AssertionError("types differ, the union must be refused")
    except TypeError:
        pass


def test_grouping_report_keeps_each_user_in_one_partition(spark, sf):
    report = orders.order_partition_by_user(spark, sf).collect()
    assert report and all(r.max_partitions_per_user == 1 for r in report)
    total = exact("SELECT count(*) FROM order_events", sf)[0][0]
    assert sum(r.rows for r in report) == total
