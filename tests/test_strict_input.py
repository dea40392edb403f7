"""Rows made up for the tests that jobs must survive, reject or give back unchanged."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from rillet.plans import cities, logs, streams, text
from rillet.plans.streams import order_first_arrivals, order_money_windows_stream, order_totals_resumable, \
    order_window_stats_exact_stream, order_windows_allowed_lateness_stream
from rillet.tables import SCHEMAS


def write(spark, base, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{base}/{name}.parquet")


def test_a_time_out_of_range_is_set_aside(spark, scratch_dir):
    body = '10.0.0.1 - - [02/Mar/2026:00:00:01 +0000] "GET /a HTTP/1.1" 200 5'
    times = ["1772409600000", "1772409600000000000", "9223372036854775", "n/a"]
    write(spark, scratch_dir, "log_events", [("f", i, {"timestamp": t, "type": "web"}, body) for i, t in enumerate(times)])
    out = os.path.join(scratch_dir, "out")
    assert sorted(r.line_no for r in logs.log_time_buckets(spark, scratch_dir, out).collect()) == [0, 2]
    assert sorted(r.line_no for r in spark.read.parquet(f"{out}/quarantine").collect()) == [1, 3]
    assert logs.log_bucket_traffic(spark, scratch_dir).agg(F.sum("events")).first()[0] == 2


@pytest.fixture()
def newest_first(spark, sf, scratch_dir, monkeypatch):
    """Tables in four files each, the newest records in the oldest file, one file to a micro-batch."""
    monkeypatch.setattr(streams, "FILES_PER_TRIGGER", 1)
    monkeypatch.setattr(cities, "FILES_PER_TRIGGER", 1)
    for name, order in {"order_events": "seq", "sensor_lines": "seq", "city_values": "seq", "topic_records": "offset"}.items():
        table = pq.read_table(os.path.join(sf, f"{name}.parquet")).sort_by(order)
        folder, size = os.path.join(scratch_dir, f"{name}.parquet"), table.num_rows // 4 + 1
        os.makedirs(folder)
        for i in range(4):
            path = os.path.join(folder, f"part-{i}.parquet")
            pq.write_table(pa.table(table.slice((3 - i) * size, size)), path)
            os.utime(path, (1_700_000_000 + 60 * i,) * 2)
    return scratch_dir


@pytest.mark.parametrize("job", [
    streams.order_running_total_stream, streams.order_keyed_list_stream, streams.sensor_count_tumbling_stream,
    streams.sensor_count_sliding_stream, streams.producer_retry_dedup_stream, cities.city_running_max_stateful])
def test_keyed_streams_refuse_records_out_of_order(spark, newest_first, job):
    with pytest.raises(Exception, match="must arrive in the order of seq"):
        job(spark, newest_first).collect()


def test_revenue_is_the_same_when_earlier_orders_come_later(spark, sf, newest_first, scratch_dir):
    run = os.path.join(scratch_dir, "run")
    found = sorted(streams.order_revenue_minutes(spark, newest_first, run).collect())
    assert found == sorted(streams.order_revenue_minutes(spark, sf).collect())
    bad = spark.read.parquet(f"{run}/quarantine/data")
    orders = spark.read.parquet(f"{sf}/order_events.parquet")
    assert bad.count() > 0 and bad.where("reason is null").count() == 0
    assert bad.join(orders, "seq", "left_anti").count() == 0
    # A restart finds nothing new.
    assert found == sorted(streams.order_revenue_minutes(spark, newest_first, run).collect())


def test_streams_lose_nothing_when_files_come_in_reverse(spark, sf, newest_first):
    from rillet.plans.orders import order_dedup_first_arrival, order_user_totals

    def rows(df):
        return sorted(map(tuple, df.collect()), key=str)

    assert rows(order_totals_resumable(spark, newest_first)) == rows(order_user_totals(spark, sf).select("user_id", "orders", "money"))
    assert rows(order_first_arrivals(spark, newest_first)) == rows(order_dedup_first_arrival(spark, sf))
    with pytest.raises(Exception, match="must arrive in the order of seq"):
        order_window_stats_exact_stream(spark, newest_first)


def test_window_streams_hold_every_window_once(spark, sf):
    orders = spark.read.parquet(f"{sf}/order_events.parquet").dropDuplicates(["seq"]).filter(
        "user_id is not null and event_time is not null")
    total = orders.agg(F.sum("money")).first()[0]
    assert order_money_windows_stream(spark, sf).agg(F.sum("money")).first()[0] == total
    assert order_windows_allowed_lateness_stream(spark, sf).agg(F.sum("money")).first()[0] == total
