"""Streaming jobs over the input tables, read as file streams.

Each run gets a fresh folder under the checkpoint root holding the stream
checkpoint and the output (a keyed table or a file sink); the returned
DataFrame reads that output.  Running a job function again with the same
folder resumes it from its checkpoint.  The jobs cover restartable totals and
upserts, keyed stateful processors, native watermark windows and sessions,
and a stream changelog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.parsing import parse_id_count
from rillet.functions.time import MAX_MILLIS, floor_millis, millis_to_time
from rillet.plans.orders import validate_orders
from rillet.session import run_folder
from rillet.sinks.tables import KeyedTable
from rillet.streaming.jobs import (
    checkpointed_word_count,
    dedupe_by_seq,
    first_arrivals_table,
    resumable_user_totals,
    upsert_frequency_sums,
)
from rillet.streaming.runner import run_available, run_batches
from rillet.streaming.stateful import (
    count_windows_with_state,
    dedupe_sequence_with_state,
    running_sum_with_state,
)
from rillet.streaming.windows import (
    allowed_lateness_stream,
    changelog_stream,
    processing_time_windows,
    session_stream,
    window_aggregate_stream,
    with_event_time,
)
from rillet.tables import stream_table

# Input files taken per micro-batch: bounds a batch's size while keeping batches few.
FILES_PER_TRIGGER = 1000


def order_totals_resumable(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Per-user order count and money total from a restartable stream of orders."""
    run = folder or run_folder(spark, "order_totals_resumable")
    stream = stream_table(spark, base_dir, "order_events", max_files_per_trigger=FILES_PER_TRIGGER)
    table = resumable_user_totals(stream, f"{run}/table", f"{run}/checkpoint")
    return table.read().select("user_id", "orders", "money")


def word_count_checkpointed(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Restartable streaming word count; every updated total is published as ``word:::count``."""
    run = folder or run_folder(spark, "word_count_checkpointed")
    lines = stream_table(spark, base_dir, "text_lines", max_files_per_trigger=FILES_PER_TRIGGER)
    table = checkpointed_word_count(lines, f"{run}/table", f"{run}/topic", f"{run}/checkpoint")
    return table.read().select("word", "count", "message")


def word_frequency_upsert_table(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """The continuous grouped frequency sum materialised as a table keyed by word."""
    run = folder or run_folder(spark, "word_frequency_upsert_table")
    tallies = stream_table(spark, base_dir, "word_tallies", max_files_per_trigger=FILES_PER_TRIGGER)
    table = upsert_frequency_sums(tallies, f"{run}/table", f"{run}/checkpoint")
    return table.read().select("word", "frequency", "updated_seq")


def order_first_arrivals(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """First arrival per order id, merged into a table keyed by order id one micro-batch at a time."""
    run = folder or run_folder(spark, "order_dedup_first_arrival")
    stream = stream_table(spark, base_dir, "order_events", max_files_per_trigger=FILES_PER_TRIGGER)
    table = first_arrivals_table(stream, f"{run}/table", f"{run}/checkpoint")
    return table.read().select("order_id", "seq", "user_id", "money", "event_time")


def order_revenue_minutes(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Orders, buyers and revenue per minute of event time from the raw order stream, each valid order once.

    The order of an id is its valid record with the smallest ``seq``, whatever the order in which records come: when an
    earlier one arrives, it replaces the later one, and the minutes are counted from the table of orders.  Each
    micro-batch handles only the orders in it; Spark keeps the first record of each id as state.
    Invalid records are written to ``<folder>/quarantine``.  With ``folder``, a run goes on where the last one there stopped.
    """
    run = folder or run_folder(spark, "order_revenue_minutes")

    def checked() -> DataFrame:
        raw = stream_table(spark, base_dir, "order_events", max_files_per_trigger=FILES_PER_TRIGGER)
        held = F.when(F.col("event_time").between(-MAX_MILLIS, MAX_MILLIS), F.col("event_time"))
        return validate_orders(raw.withColumn("_given", F.col("event_time")).withColumn("event_time", held))

    bad = checked().where("not valid").withColumn("event_time", F.col("_given")).drop("_given", "valid")
    run_available(bad, f"{run}/quarantine")
    record = F.struct("seq", "user_id", "money", floor_millis("event_time", 60_000).alias("minute"))
    firsts = checked().where("valid").groupBy("order_id").agg(F.min(record).alias("first"))
    orders = KeyedTable(spark, f"{run}/orders", ["order_id"], compact_every=10)
    run_batches(firsts, orders.upsert, f"{run}/checkpoint", output_mode="update")
    return (orders.read().groupBy(millis_to_time("first.minute").alias("minute_start"))
            .agg(F.count(F.lit(1)).alias("orders"), F.count_distinct("first.user_id").alias("buyers"),
                 F.sum("first.money").alias("revenue")))


def word_frequency_changelog_stream(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """The retract changelog of word frequency sums, computed on a stream one micro-batch at a time."""
    run = folder or run_folder(spark, "word_frequency_changelog_stream")
    tallies = stream_table(spark, base_dir, "word_tallies", max_files_per_trigger=FILES_PER_TRIGGER)
    changes = changelog_stream(tallies, "word", "seq", "frequency", f"{run}/totals", f"{run}/changes",
                               f"{run}/checkpoint")
    return changes.history().select("seq", "is_add", "word", "frequency")


def order_money_windows_stream(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Money per user in 5 s event-time windows on a live stream, with Spark's own 3 s watermark.

    Each micro-batch merges the windows it changed into a table keyed by user
    and window, so windows still open at the end are there too.  Windows behind
    the watermark take no more records.  Replayed copies count once.
    """
    run = folder or run_folder(spark, "order_money_windows_stream")
    timed = _timed_orders(spark, base_dir, "event_ts").withWatermark("event_ts", "3 seconds")
    sums = window_aggregate_stream(timed, ["user_id"], "event_ts", "5 seconds", None,
                                   [F.sum("money").cast("long").alias("money")])
    return _merged_windows(sums, run).select("user_id", "window_start", "window_end", "money")


def _timed_orders(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The order stream with an event-time column, each delivery once."""
    orders = dedupe_by_seq(stream_table(spark, base_dir, "order_events", max_files_per_trigger=FILES_PER_TRIGGER))
    return with_event_time(orders.filter(F.col("user_id").isNotNull() & F.col("event_time").isNotNull()), "event_time", name)


def _merged_windows(windows: DataFrame, run: str) -> DataFrame:
    """Run an aggregation in update mode and keep the last result of each user and window."""
    table = KeyedTable(windows.sparkSession, f"{run}/table", ["user_id", "window_start"], compact_every=10)
    run_batches(windows, table.upsert, f"{run}/checkpoint", output_mode="update")
    rows = table.read()
    return windows.sparkSession.createDataFrame([], windows.schema) if rows is None else rows


def order_window_stats_stream(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Continuous SQL on a live order stream: count, max and min money per user and 5 s window.

    The stream is registered as the view ``order_events_stream`` with the
    event-time column ``rowtime`` and a 5 s watermark; each micro-batch merges
    the windows it changed into a table keyed by user and window.
    """
    run = folder or run_folder(spark, "order_window_stats_stream")
    timed = _timed_orders(spark, base_dir, "rowtime").withWatermark("rowtime", "5 seconds")
    timed.createOrReplaceTempView("order_events_stream")
    return _merged_windows(spark.sql(ORDER_WINDOW_STATS_STREAM_SPARK_SQL), run).select(
        "user_id", "window_start", "window_end", "order_count", "max_money", "min_money")


ORDER_WINDOW_STATS_STREAM_SPARK_SQL = """
SELECT user_id, window.start AS window_start, window.end AS window_end,
       count(*) AS order_count, max(money) AS max_money, min(money) AS min_money
FROM order_events_stream
GROUP BY user_id, window(rowtime, '5 seconds')
"""


def order_window_stats_exact_stream(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Order count, max and min money per user and 5 s window on a stream, with the exact watermark.

    The high-water mark and the open windows are carried between micro-batches
    (see ``rillet.streaming.lateness``), so the result equals the batch job's
    however the input is cut; windows fire when the 5 s-delayed watermark
    passes them.
    """
    from rillet.streaming.lateness import all_windows, exact_window_stream

    run = folder or run_folder(spark, "order_window_stats_exact_stream")
    orders = dedupe_by_seq(stream_table(spark, base_dir, "order_events", max_files_per_trigger=FILES_PER_TRIGGER))
    fired, open_windows, _ = exact_window_stream(orders, "user_id", "seq", "event_time", "money", 5_000, 5_000, run)
    out = all_windows(fired, open_windows)
    return out.select("user_id", F.timestamp_millis("window_start_ms").alias("window_start"),
                      F.timestamp_millis("window_end_ms").alias("window_end"),
                      F.col("records").alias("order_count"), F.col("largest").cast("int").alias("max_money"),
                      F.col("smallest").cast("int").alias("min_money"))


def order_money_windows_exact_stream(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Money per user and 5 s window on a stream with the exact 3 s-delay watermark; late records dropped."""
    from rillet.streaming.lateness import all_windows, exact_window_stream

    run = folder or run_folder(spark, "order_money_windows_exact_stream")
    orders = dedupe_by_seq(stream_table(spark, base_dir, "order_events", max_files_per_trigger=FILES_PER_TRIGGER))
    fired, open_windows, _ = exact_window_stream(orders, "user_id", "seq", "event_time", "money", 5_000, 3_000, run)
    return all_windows(fired, open_windows).select(
        "user_id", F.timestamp_millis("window_start_ms").alias("window_start"),
        F.timestamp_millis("window_end_ms").alias("window_end"), F.col("total").alias("money"))


def _exact_lateness_run(spark: SparkSession, base_dir: str, job: str, folder: str | None):
    from rillet.streaming.lateness import exact_window_stream

    run = folder or run_folder(spark, job)
    orders = dedupe_by_seq(stream_table(spark, base_dir, "order_events", max_files_per_trigger=FILES_PER_TRIGGER))
    return exact_window_stream(orders, "user_id", "seq", "event_time", "money", 5_000, 3_000, run,
                               lateness_ms=3_000, extra=["order_id"])


def order_windows_allowed_lateness_exact_stream(spark: SparkSession, base_dir: str,
                                                folder: str | None = None) -> DataFrame:
    """Money per user and 5 s window on a stream with 3 s delay and 3 s allowed lateness, exact.

    ``emissions`` counts the window's first firing (when it has on-time
    records) and one re-firing per allowed late record.
    """
    from rillet.streaming.lateness import all_windows

    fired, open_windows, _ = _exact_lateness_run(spark, base_dir, "order_windows_allowed_lateness_exact_stream",
                                                 folder)
    out = all_windows(fired, open_windows)
    emissions = (F.when(F.col("on_time_records") > 0, 1).otherwise(0) + F.col("allowed_records")).cast("long")
    return out.select("user_id", F.timestamp_millis("window_start_ms").alias("window_start"),
                      F.timestamp_millis("window_end_ms").alias("window_end"), F.col("total").alias("money"),
                      emissions.alias("emissions"))


def order_too_late_records_stream(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """The side output of the exact allowed-lateness stream: records too late even for 3 s of lateness."""
    _, _, too_late = _exact_lateness_run(spark, base_dir, "order_too_late_records_stream", folder)
    late = too_late.history()
    if late is None:
        return spark.createDataFrame([], "seq long, order_id string, user_id int, money int, event_time long")
    return late.select("seq", "order_id", "user_id", "money", "event_time")


def order_lateness_classes_stream(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Every order with its exact watermark and lateness class, computed on a stream batch by batch."""
    from rillet.streaming.lateness import lateness_classes_stream

    run = folder or run_folder(spark, "order_lateness_classes_stream")
    orders = dedupe_by_seq(stream_table(spark, base_dir, "order_events", max_files_per_trigger=FILES_PER_TRIGGER))
    classes = lateness_classes_stream(orders, "user_id", "seq", "event_time", 5_000, 3_000, 3_000, run)
    return classes.history().select("seq", "user_id", "event_time",
                                    F.timestamp_millis("window_start_ms").alias("window_start"),
                                    "watermark", "class")


def order_window_trace_stream(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Per user and 5 s window, the on-time members' times (HH:mm:ss, UTC) in arrival order, from a stream.

    The stream classifies every order with the exact watermark (3 s delay) and
    logs it; the trace groups the on-time records of that log.
    """
    from rillet.functions.time import utc_clock
    from rillet.streaming.lateness import lateness_classes_stream

    run = folder or run_folder(spark, "order_window_trace_stream")
    orders = dedupe_by_seq(stream_table(spark, base_dir, "order_events", max_files_per_trigger=FILES_PER_TRIGGER))
    classes = lateness_classes_stream(orders, "user_id", "seq", "event_time", 5_000, 3_000, 0, run).history()
    members = F.array_sort(F.collect_list(F.struct("seq", utc_clock("event_time").alias("t"))))
    return (classes.filter(F.col("class") == "on_time")
                   .groupBy("user_id", "window_start_ms")
                   .agg(F.transform(members, lambda m: m["t"]).alias("event_times"))
                   .select("user_id", F.timestamp_millis("window_start_ms").alias("window_start"),
                           F.timestamp_millis(F.col("window_start_ms") + 5_000).alias("window_end"),
                           "event_times"))


def order_lateness_report_stream(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Hourly counts per user of on-time, allowed and too-late orders, from the stream's lateness log."""
    from rillet.functions.time import floor_millis
    from rillet.streaming.lateness import lateness_classes_stream

    run = folder or run_folder(spark, "order_lateness_report_stream")
    orders = dedupe_by_seq(stream_table(spark, base_dir, "order_events", max_files_per_trigger=FILES_PER_TRIGGER))
    classes = lateness_classes_stream(orders, "user_id", "seq", "event_time", 5_000, 3_000, 3_000, run).history()
    hour = F.timestamp_millis(floor_millis("event_time", 3_600_000)).alias("hour_start")
    return (classes.groupBy("user_id", hour)
                   .agg(F.count_if(F.col("class") == "on_time").alias("on_time"),
                        F.count_if(F.col("class") == "allowed").alias("allowed"),
                        F.count_if(F.col("class") == "too_late").alias("too_late")))


def order_windows_allowed_lateness_stream(spark: SparkSession, base_dir: str,
                                          folder: str | None = None) -> DataFrame:
    """Money per user and 5 s window on a live stream, 3 s delay plus 3 s allowed lateness.

    Update mode re-emits a window's corrected total whenever late records
    change it; every emission is kept with the micro-batch that produced it.
    """
    run = folder or run_folder(spark, "order_windows_allowed_lateness_stream")
    timed = _timed_orders(spark, base_dir, "event_ts")
    sums = allowed_lateness_stream(timed, ["user_id"], "event_ts", "5 seconds", 3, 3,
                                   [F.sum("money").cast("long").alias("money")])
    emissions = KeyedTable(spark, f"{run}/emissions", ["user_id", "window_start", "batch_id"])
    run_batches(sums, emissions.write_batch, f"{run}/checkpoint", output_mode="update")
    history = emissions.history()
    if history is None:
        return spark.createDataFrame([], "user_id int, window_start timestamp, window_end timestamp, "
                                         "money long, batch_id long")
    return history.select("user_id", "window_start", "window_end", "money", F.col("batch_id").cast("long"))


def _run_to_folder(spark: SparkSession, stream: DataFrame, job: str, folder: str | None) -> DataFrame:
    run = folder or run_folder(spark, job)
    run_available(stream, run)
    return spark.read.parquet(f"{run}/data")


def _sensor_readings_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = stream_table(spark, base_dir, "sensor_lines", max_files_per_trigger=FILES_PER_TRIGGER)
    parsed = lines.select("seq", "arrival_time", parse_id_count("line").alias("p"))
    return parsed.filter("p.valid").select("seq", "arrival_time", F.col("p.sensor_id").alias("sensor_id"),
                                           F.col("p.count").alias("count"))


def sensor_count_sliding_stream(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Sliding count windows (5 readings every 3) on the sensor stream, kept in keyed state."""
    windows = count_windows_with_state(_sensor_readings_stream(spark, base_dir), "sensor_id", "seq", "count", 5, 3)
    out = _run_to_folder(spark, windows, "sensor_count_sliding_stream", folder)
    return out.select("seq", F.col("key").alias("sensor_id"), "readings", F.col("total").alias("total_count"))


def sensor_count_tumbling_stream(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Tumbling count windows of 5 readings on the sensor stream, kept in keyed state."""
    windows = count_windows_with_state(_sensor_readings_stream(spark, base_dir), "sensor_id", "seq", "count", 5, 5)
    out = _run_to_folder(spark, windows, "sensor_count_tumbling_stream", folder)
    return out.select(F.col("key").alias("sensor_id"), (F.col("n") / 5).cast("long").alias("group_no"),
                      F.col("seq").alias("last_seq"), F.col("total").alias("total_count"))


def sensor_sessions_stream(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Sessions of sensor readings on a live stream (10 s gap, arrival time).

    Every micro-batch writes all sessions so far; the last one holds the result.
    """
    run = folder or run_folder(spark, "sensor_sessions_stream")
    sessions = session_stream(_sensor_readings_stream(spark, base_dir), ["sensor_id"], "arrival_time", "10 seconds",
                              [F.count(F.lit(1)).alias("readings"), F.sum("count").cast("long").alias("total_count")])
    table = KeyedTable(spark, f"{run}/sessions", ["sensor_id", "session_start"])
    run_batches(sessions, table.write_batch, f"{run}/checkpoint", output_mode="complete")
    batches = table.committed()
    if not batches:
        return spark.createDataFrame([], sessions.schema)
    return table.history().filter(F.col("batch_id") == batches[-1]).drop("batch_id")


def sensor_tumbling_ingest_stream(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Sum of counts per sensor in 5 s tumbling windows of the clock at ingest, on a live stream.

    Update mode emits each window's running sum at every trigger; the sums are
    merged into a table keyed by sensor and window.  The ingest-time watermark
    drops a window's state once the clock has passed it.
    """
    run = folder or run_folder(spark, "sensor_tumbling_ingest_stream")
    readings = _sensor_readings_stream(spark, base_dir)
    windows = processing_time_windows(readings, ["sensor_id"], "5 seconds",
                                      [F.sum("count").cast("long").alias("total_count")])
    table = KeyedTable(spark, f"{run}/table", ["sensor_id", "window_start"], compact_every=10)
    run_batches(windows, table.upsert, f"{run}/checkpoint", output_mode="update")
    out = table.read()
    if out is None:
        return spark.createDataFrame([], "sensor_id string, window_start timestamp, window_end timestamp, "
                                         "total_count long")
    return out.select("sensor_id", "window_start", "window_end", "total_count")


def order_keyed_list_stream(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Each user's order ids in arrival order, kept in keyed list state on a stream.

    Every micro-batch emits the updated users' lists; they are upserted into a
    table keyed by user, whose rows are the lists so far.
    """
    from rillet.streaming.stateful import keyed_list_with_state

    run = folder or run_folder(spark, "order_keyed_list_stream")
    orders = dedupe_by_seq(stream_table(spark, base_dir, "order_events", max_files_per_trigger=FILES_PER_TRIGGER))
    lists = keyed_list_with_state(orders.filter(F.col("user_id").isNotNull()), "user_id", "seq", "order_id")
    table = KeyedTable(spark, f"{run}/table", ["key"], compact_every=10)
    run_batches(lists, table.upsert, f"{run}/checkpoint")
    return table.read().select(F.col("key").cast("int").alias("user_id"), F.col("items").alias("order_ids"))


def order_running_total_stream(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Per-user running money total for every order, as a keyed stream sum emits it."""
    orders = dedupe_by_seq(stream_table(spark, base_dir, "order_events",
                                        max_files_per_trigger=FILES_PER_TRIGGER))
    sums = running_sum_with_state(orders.filter(F.col("user_id").isNotNull()), "user_id", "seq", "money")
    out = _run_to_folder(spark, sums, "order_running_total_stream", folder)
    return out.select("seq", F.col("key").cast("int").alias("user_id"), F.col("value").cast("int").alias("money"),
                      F.col("total").alias("total_money"))


def producer_retry_dedup_stream(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Drop producer retries on the log stream, holding one sequence number per producer partition."""
    records = stream_table(spark, base_dir, "topic_records", max_files_per_trigger=FILES_PER_TRIGGER)
    kept = dedupe_sequence_with_state(records, ["topic", "partition", "producer_id"], "offset", "producer_seq")
    out = _run_to_folder(spark, kept, "producer_retry_dedup_stream", folder)
    parts = F.split("key", "/")
    return out.select(parts[0].alias("topic"), parts[1].cast("int").alias("partition"),
                      F.col("seq").alias("offset"), parts[2].cast("long").alias("producer_id"),
                      F.col("value").alias("producer_seq"))


# ------------------------------------------------------------- DuckDB SQL ---

RESUMABLE_TOTALS_SQL = """
WITH r AS (SELECT DISTINCT * FROM order_events WHERE user_id IS NOT NULL)
SELECT user_id, count(*) AS orders, CAST(sum(money) AS BIGINT) AS money FROM r GROUP BY user_id
"""

CHECKPOINTED_WORD_COUNT_SQL = """
WITH t AS (
  SELECT unnest(CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(value, ' '), ' ') END) AS word
  FROM text_lines)
SELECT word, count(*) AS count, word || ':::' || CAST(count(*) AS VARCHAR) AS message FROM t GROUP BY word
"""

UPSERT_TABLE_SQL = """
SELECT word, CAST(sum(frequency) AS BIGINT) AS frequency, max(seq) AS updated_seq FROM word_tallies GROUP BY word
"""

REVENUE_MINUTES_SQL = """
WITH v AS (
  SELECT DISTINCT * FROM order_events
  WHERE regexp_full_match(order_id, '[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}')
    AND user_id IS NOT NULL AND money BETWEEN 0 AND 100
    AND event_time BETWEEN -9223372036854775 AND 9223372036854775
), f AS (SELECT DISTINCT ON (order_id) * FROM v ORDER BY order_id, seq)
SELECT make_timestamp(CAST(floor(event_time / 60000) AS BIGINT) * 60000000) AS minute_start, count(*) AS orders,
       count(DISTINCT user_id) AS buyers, CAST(sum(money) AS BIGINT) AS revenue
FROM f GROUP BY 1
"""
