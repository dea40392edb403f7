"""Jobs over the order stream ``order_events``.

Records are identified by ``seq`` (arrival position); exact replays share a
``seq`` and count once.  Event time is ``event_time`` in epoch milliseconds.
The windowed jobs compute the watermark that each record sees from the
arrival order (see ``rillet.operators.lateness``), so their results are exact
and independent of how the input is cut into batches.

Each job is a function ``(spark, base_dir) -> DataFrame``; the ``*_SQL``
constants state the same results in DuckDB SQL over the input tables and are
used by the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.parsing import is_uuid_text
from rillet.functions.time import floor_millis, millis_to_time, utc_clock
from rillet.operators.aggregates import keyed_totals
from rillet.operators.lateness import ALLOWED, ON_TIME, TOO_LATE, lateness_classes
from rillet.operators.ordered import Running, running_aggregates
from rillet.operators.partitioning import gather, partition_profile, partition_random
from rillet.operators.routing import route_by_tag
from rillet.operators.scores import with_scores
from rillet.operators.udfs import apply_in_order
from rillet.session import run_folder, shuffle_partitions
from rillet.tables import read_table

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
WINDOW_MS = 5_000
DELAY_MS = 3_000
LATENESS_MS = 3_000
STATS_DELAY_MS = 5_000


def orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "order_events")


def timed_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records that carry a user and an event time; only these move the watermark."""
    return (orders(spark, base_dir)
            .filter(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
            .select("seq", "order_id", "user_id", "money", "event_time"))


def distinct_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per ``seq``: replayed deliveries are exact copies."""
    return orders(spark, base_dir).dropDuplicates(["seq"])


def _classified(spark: SparkSession, base_dir: str, delay_ms: int, lateness_ms: int) -> DataFrame:
    return lateness_classes(timed_orders(spark, base_dir), "event_time", WINDOW_MS, delay_ms, lateness_ms)


def _window_cols() -> list:
    return [millis_to_time("window_start_ms").alias("window_start"),
            millis_to_time("window_end_ms").alias("window_end")]


# ---------------------------------------------------------------- lateness ---

def order_lateness_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order with the watermark it saw and its class for its 5 s window (3 s delay, 3 s lateness)."""
    c = _classified(spark, base_dir, DELAY_MS, LATENESS_MS)
    return c.select("seq", "user_id", "event_time", millis_to_time("window_start_ms").alias("window_start"),
                    "watermark", "class")


def order_lateness_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and hour of event time: counts of on-time, allowed and too-late orders."""
    c = _classified(spark, base_dir, DELAY_MS, LATENESS_MS)
    hour = millis_to_time(floor_millis("event_time", 3_600_000)).alias("hour_start")
    return (c.groupBy("user_id", hour)
             .agg(F.count_if(F.col("class") == ON_TIME).alias("on_time"),
                  F.count_if(F.col("class") == ALLOWED).alias("allowed"),
                  F.count_if(F.col("class") == TOO_LATE).alias("too_late")))


def order_money_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Money per user in 5 s event-time windows with 3 s delay; late records are dropped."""
    c = _classified(spark, base_dir, DELAY_MS, 0).filter(F.col("class") == ON_TIME)
    return (c.groupBy("user_id", "window_start_ms", "window_end_ms")
             .agg(F.sum("money").alias("money"))
             .select("user_id", *_window_cols(), "money"))


def order_window_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Continuous SQL over the order stream: count, max and min money per user and 5 s window.

    The stream is registered as the view ``order_stream`` whose ``rowtime``
    column is the event time; records behind the 5 s watermark are dropped.
    Window bounds are part of the output so that rows can be told apart.
    """
    c = _classified(spark, base_dir, STATS_DELAY_MS, 0)
    (c.filter(F.col("class") == ON_TIME)
      .withColumn("rowtime", millis_to_time("event_time"))
      .createOrReplaceTempView("order_stream"))
    return spark.sql(ORDER_STREAM_WINDOW_STATS_SPARK_SQL)


ORDER_STREAM_WINDOW_STATS_SPARK_SQL = """
SELECT user_id,
       window.start AS window_start,
       window.end AS window_end,
       count(*) AS order_count,
       max(money) AS max_money,
       min(money) AS min_money
FROM order_stream
GROUP BY user_id, window(rowtime, '5 seconds')
"""


def order_window_trace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and 5 s window: bounds and the on-time members' times (HH:mm:ss, UTC) in arrival order."""
    c = _classified(spark, base_dir, DELAY_MS, 0).filter(F.col("class") == ON_TIME)
    members = F.array_sort(F.collect_list(F.struct("seq", utc_clock("event_time").alias("t"))))
    return (c.groupBy("user_id", "window_start_ms", "window_end_ms")
             .agg(F.transform(members, lambda m: m["t"]).alias("event_times"))
             .select("user_id", *_window_cols(), "event_times"))


def order_windows_allowed_lateness(spark: SparkSession, base_dir: str, too_late_path: str | None = None) -> DataFrame:
    """Money per user and 5 s window with 3 s delay and 3 s allowed lateness.

    A window emits once when the watermark first passes it (if it has on-time
    records) and once more for each allowed late record; ``money`` is the final
    total and ``emissions`` the number of results emitted.  Records too late even
    for that are written to a side output.
    """
    run = run_folder(spark, "order_windows_allowed_lateness")
    classified = _classified(spark, base_dir, DELAY_MS, LATENESS_MS)
    classified.write.parquet(f"{run}/classes")      # two outputs follow; classify once
    c = spark.read.schema(classified.schema).parquet(f"{run}/classes")
    _too_late(c).write.parquet(too_late_path or f"{run}/too_late")
    kept = c.filter(F.col("class") != TOO_LATE)
    return (kept.groupBy("user_id", "window_start_ms", "window_end_ms")
                .agg(F.sum("money").alias("money"),
                     (F.when(F.count_if(F.col("class") == ON_TIME) > 0, 1).otherwise(0)
                      + F.count_if(F.col("class") == ALLOWED)).cast("long").alias("emissions"))
                .select("user_id", *_window_cols(), "money", "emissions"))


def order_too_late_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Side output of the allowed-lateness job: records too late even for 3 s of lateness."""
    return _too_late(_classified(spark, base_dir, DELAY_MS, LATENESS_MS))


def _too_late(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("class") == TOO_LATE).select("seq", "order_id", "user_id", "money", "event_time")


# ------------------------------------------------------ keyed aggregations ---

def order_running_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-user running total of money, one row per order in arrival order."""
    base = orders(spark, base_dir).filter(F.col("user_id").isNotNull()).select("seq", "user_id", "money")
    out = running_aggregates(base, ["user_id"], ["seq"], [Running("total_money", "sum", "money")],
                             dedupe_on=["seq"])
    return out.select("seq", "user_id", "money", F.col("total_money").cast("long").alias("total_money"))


def order_user_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of orders and total money per user, folding each user's records by addition."""
    base = distinct_orders(spark, base_dir).filter(F.col("user_id").isNotNull())
    return keyed_totals(base, ["user_id"], "money", count_name="orders", sum_name="money")


def order_keyed_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's order ids in arrival order, as keyed list state accumulates them.

    Lists are built map-side and merged after the shuffle; the result row of a
    user holds the user's whole list, so it is as large as that history.
    """
    base = distinct_orders(spark, base_dir).filter(F.col("user_id").isNotNull())
    items = F.array_sort(F.collect_list(F.struct("seq", "order_id")))
    return base.groupBy("user_id").agg(F.transform(items, lambda x: x["order_id"]).alias("order_ids"))


def first_arrivals(df: DataFrame) -> DataFrame:
    """One row per order id: the record with the smallest ``seq`` (map-side combined)."""
    first = F.min(F.struct("seq", "user_id", "money", "event_time")).alias("r")
    return (df.groupBy("order_id").agg(first)
              .select("order_id", "r.seq", "r.user_id", "r.money", "r.event_time"))


def order_dedup_first_arrival(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep the first arrival of each order id, dropping resends and replays."""
    return first_arrivals(orders(spark, base_dir))


def order_customer_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score customers from 1 to 5 by how recently, how often and for how much they ordered, against all others.

    Only valid records count, and of those with the same order id only the first to arrive.
    """
    firsts = first_arrivals(validate_orders(orders(spark, base_dir)).where("valid"))
    customers = firsts.groupBy("user_id").agg(
        F.max("event_time").alias("last_event_time"), F.count(F.lit(1)).alias("orders"), F.sum("money").alias("revenue"))
    return with_scores(customers, {"recency": "last_event_time", "frequency": "orders", "monetary": "revenue"})


# --------------------------------------------------- validation & routing ---

def validate_orders(df: DataFrame) -> DataFrame:
    """Add ``valid`` and ``reason`` (the first failing check, null when valid)."""
    reason = (F.when(~is_uuid_text("order_id"), F.lit("bad_order_id"))
               .when(F.col("user_id").isNull(), F.lit("missing_user"))
               .when(F.col("event_time").isNull(), F.lit("missing_event_time"))
               .when(F.col("money").isNull(), F.lit("missing_money"))
               .when((F.col("money") < 0) | (F.col("money") > 100), F.lit("money_out_of_range")))
    return df.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def order_events_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate orders; good rows go to a clean table, bad rows with a reason to quarantine.

    Both tables are written in one pass, as the ``valid=true`` and
    ``valid=false`` folders of one output; the result is read back from them.
    """
    out = run_folder(spark, "order_events_validation")
    checked = validate_orders(distinct_orders(spark, base_dir))
    checked.write.partitionBy("valid").parquet(out)
    return spark.read.parquet(out).select("seq", F.col("valid").cast("boolean"), "reason")


def order_odd_even_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Route orders to the side outputs ``odd`` and ``even`` by money; the main output stays empty.

    Each output is written to a folder of its own; the result reads them back together.
    """
    base = distinct_orders(spark, base_dir).filter(F.col("money").isNotNull())
    tag = F.when(F.col("money") % 2 == 0, F.lit("even")).otherwise(F.lit("odd"))
    outputs = route_by_tag(base.select("seq", "money"), tag, ["odd", "even"])
    out = run_folder(spark, "order_odd_even_split")
    for name, rows in outputs.items():
        rows.write.parquet(f"{out}/{name}")
    return spark.read.parquet(*[f"{out}/{name}" for name in outputs])


# --------------------------------------------------------------- sketches ---

def _minute_windows(df: DataFrame) -> list:
    start = floor_millis("event_time", 60_000)
    return [millis_to_time(start).alias("window_start"), millis_to_time(start + 60_000).alias("window_end")]


def order_money_quantiles_approx(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of money per one-minute event-time window."""
    base = (distinct_orders(spark, base_dir)
            .filter(F.col("event_time").isNotNull() & F.col("money").isNotNull()))
    q = F.percentile_approx("money", F.array(F.lit(0.5), F.lit(0.95)), accuracy)
    return (base.groupBy(*_minute_windows(base))
                .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
                .select("window_start", "window_end", "orders",
                        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")))


def order_distinct_users_approx(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct buyers per one-minute event-time window (HyperLogLog++)."""
    base = (distinct_orders(spark, base_dir)
            .filter(F.col("user_id").isNotNull() & F.col("event_time").isNotNull()))
    return (base.groupBy(*_minute_windows(base))
                .agg(F.count(F.lit(1)).alias("orders"),
                     F.approx_count_distinct("user_id", rsd).alias("users")))


# ------------------------------------------------------- distribution & UDF ---

def order_random_spread(spark: SparkSession, base_dir: str, partitions: int = 8) -> DataFrame:
    """Spread all orders at random over partitions, so that a hot user's orders load all of them alike."""
    return partition_random(orders(spark, base_dir).select("seq", "user_id"), partitions, "seq")


def order_partition_skew_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per processing partition when hashed by user (hot user skew) and after rebalancing."""
    n = shuffle_partitions(spark)
    base = orders(spark, base_dir).select("seq", "user_id")
    by_key = partition_profile(base.repartition(n, "user_id"), "by_user")
    balanced = partition_profile(base.repartition(n), "rebalanced")
    return by_key.unionByName(balanced)


def order_partition_by_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Redistribute orders so that each user's rows share one partition; report the placement.

    Per partition: the users and rows it holds, and the largest number of
    partitions any of its users was seen in (1 when equal keys sit together).
    The report has one row per partition and is gathered into one partition.
    """
    n = shuffle_partitions(spark)
    placed = (orders(spark, base_dir).select("seq", "user_id").repartition(n, "user_id")
              .withColumn("partition", F.spark_partition_id()))
    per_user = placed.groupBy("user_id").agg(F.countDistinct("partition").alias("spread"),
                                             F.min("partition").alias("partition"),
                                             F.count(F.lit(1)).alias("rows"))
    return gather(per_user.groupBy("partition").agg(F.count(F.lit(1)).alias("users"),
                                                    F.sum("rows").alias("rows"),
                                                    F.max("spread").alias("max_partitions_per_user")))


GROUP_FOLD_SCHEMA = ("user_id int, window_start timestamp, orders long, money long, "
                     "first_seq long, last_seq long, largest_rise long")


def _fold_window(rows: dict[str, list]) -> dict:
    """User fold over one user's records of one window, in arrival order."""
    money = rows["money"]
    known = [m for m in money if m is not None]
    rises = [b - a for a, b in zip(money[:-1], money[1:]) if a is not None and b is not None]
    return {
        "user_id": rows["user_id"][0],
        "window_start": EPOCH + dt.timedelta(milliseconds=rows["window_start_ms"][0]),
        "orders": len(money),
        "money": sum(known) if known else None,
        "first_seq": rows["seq"][0],
        "last_seq": rows["seq"][-1],
        "largest_rise": max(rises, default=None),
    }


def order_window_fold(spark: SparkSession, base_dir: str) -> DataFrame:
    """A user-written fold per user and one-minute window, seeing records in arrival order.

    Groups are bounded by the window, not by the user, so a hot user does not
    put all of its history into one group.
    """
    base = (distinct_orders(spark, base_dir)
            .filter(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
            .withColumn("window_start_ms", floor_millis("event_time", 60_000))
            .select("seq", "user_id", "money", "window_start_ms"))
    return apply_in_order(base, ["user_id", "window_start_ms"], ["seq"], _fold_window, GROUP_FOLD_SCHEMA, lists=True)


# ------------------------------------------------------------- DuckDB SQL ---

_TRACE_SQL = """
WITH r AS (
  SELECT DISTINCT seq, order_id, user_id, money, event_time FROM order_events
  WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), t AS (
  SELECT *, max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - {delay} - 1 AS wm,
         CAST(floor(event_time / 5000) AS BIGINT) * 5000 AS ws
  FROM r
), c AS (
  SELECT *, ws + 5000 AS we,
         CASE WHEN wm IS NULL OR wm < ws + 5000 - 1 THEN 'on_time'
              WHEN wm < ws + 5000 - 1 + 3000 THEN 'allowed' ELSE 'too_late' END AS class
  FROM t
)
"""

LATENESS_CLASSES_SQL = _TRACE_SQL.format(delay=3000) + """
SELECT seq, user_id, event_time, make_timestamp(ws * 1000) AS window_start, wm AS watermark, class FROM c
"""

LATENESS_REPORT_SQL = _TRACE_SQL.format(delay=3000) + """
SELECT user_id, make_timestamp(CAST(floor(event_time / 3600000) AS BIGINT) * 3600000 * 1000) AS hour_start,
       count(*) FILTER (WHERE class = 'on_time') AS on_time,
       count(*) FILTER (WHERE class = 'allowed') AS allowed,
       count(*) FILTER (WHERE class = 'too_late') AS too_late
FROM c GROUP BY ALL
"""

MONEY_WINDOWS_SQL = _TRACE_SQL.format(delay=3000) + """
SELECT user_id, make_timestamp(ws * 1000) AS window_start, make_timestamp(we * 1000) AS window_end,
       sum(money) AS money
FROM c WHERE class = 'on_time' GROUP BY user_id, ws, we
"""

WINDOW_STATS_SQL = _TRACE_SQL.format(delay=5000) + """
SELECT user_id, make_timestamp(ws * 1000) AS window_start, make_timestamp(we * 1000) AS window_end,
       count(*) AS order_count, max(money) AS max_money, min(money) AS min_money
FROM c WHERE class = 'on_time' GROUP BY user_id, ws, we
"""

WINDOW_TRACE_SQL = _TRACE_SQL.format(delay=3000) + """
SELECT user_id, make_timestamp(ws * 1000) AS window_start, make_timestamp(we * 1000) AS window_end,
       list(strftime(make_timestamp(event_time * 1000), '%H:%M:%S') ORDER BY seq) AS event_times
FROM c WHERE class = 'on_time' GROUP BY user_id, ws, we
"""

ALLOWED_LATENESS_SQL = _TRACE_SQL.format(delay=3000) + """
SELECT user_id, make_timestamp(ws * 1000) AS window_start, make_timestamp(we * 1000) AS window_end,
       sum(money) AS money,
       CAST((CASE WHEN count(*) FILTER (WHERE class = 'on_time') > 0 THEN 1 ELSE 0 END)
            + count(*) FILTER (WHERE class = 'allowed') AS BIGINT) AS emissions
FROM c WHERE class <> 'too_late' GROUP BY user_id, ws, we
"""

TOO_LATE_SQL = _TRACE_SQL.format(delay=3000) + """
SELECT seq, order_id, user_id, money, event_time FROM c WHERE class = 'too_late'
"""

RUNNING_TOTAL_SQL = """
WITH r AS (SELECT DISTINCT seq, user_id, money FROM order_events WHERE user_id IS NOT NULL)
SELECT seq, user_id, money,
       CAST(sum(money) OVER (PARTITION BY user_id ORDER BY seq
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total_money
FROM r
"""

USER_TOTALS_SQL = """
WITH r AS (SELECT DISTINCT * FROM order_events WHERE user_id IS NOT NULL)
SELECT user_id, count(*) AS orders, CAST(sum(money) AS BIGINT) AS money FROM r GROUP BY user_id
"""

KEYED_LIST_SQL = """
WITH r AS (SELECT DISTINCT * FROM order_events WHERE user_id IS NOT NULL)
SELECT user_id, list(order_id ORDER BY seq) AS order_ids FROM r GROUP BY user_id
"""

FIRST_ARRIVAL_SQL = """
WITH r AS (SELECT DISTINCT seq, order_id, user_id, money, event_time FROM order_events)
SELECT order_id, seq, user_id, money, event_time
FROM r QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1
"""

VALIDATION_SQL = """
WITH r AS (SELECT DISTINCT * FROM order_events), v AS (
  SELECT seq, CASE
    WHEN NOT coalesce(regexp_full_match(order_id,
         '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}'), false)
      THEN 'bad_order_id'
    WHEN user_id IS NULL THEN 'missing_user'
    WHEN event_time IS NULL THEN 'missing_event_time'
    WHEN money IS NULL THEN 'missing_money'
    WHEN money < 0 OR money > 100 THEN 'money_out_of_range' END AS reason
  FROM r)
SELECT seq, reason IS NULL AS valid, reason FROM v
"""

CUSTOMER_SCORES_SQL = """
WITH v AS (
  SELECT * FROM order_events
  WHERE regexp_full_match(order_id, '[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}')
    AND user_id IS NOT NULL AND event_time IS NOT NULL AND money BETWEEN 0 AND 100
), f AS (SELECT DISTINCT ON (order_id) * FROM v ORDER BY order_id, seq),
u AS (
  SELECT user_id, max(event_time) AS last_event_time, count(*) AS orders, CAST(sum(money) AS BIGINT) AS revenue
  FROM f GROUP BY user_id)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_event_time) - 1) // count(*) OVER () AS INTEGER) AS recency,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency,
       CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS INTEGER) AS monetary
FROM u
"""

ODD_EVEN_SQL = """
SELECT DISTINCT seq, money, CASE WHEN money % 2 = 0 THEN 'even' ELSE 'odd' END AS tag
FROM order_events WHERE money IS NOT NULL
"""
