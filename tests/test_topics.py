"""Topics kept as files: publishing, consuming and archiving across restarts, replays and new partitions."""

import collections
import datetime as dt
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rillet.plans.logs import log_publish_topic
from rillet.sinks.archive import archive_topics, positions, read_archive
from rillet.sinks.files import lines_per_file, write_rolling_text
from rillet.sources.log_source import read_log, read_log_stream

RECORD = "topic string, partition int, offset long, timestamp timestamp, key string, value string"
START = dt.datetime(2024, 1, 1, 10, 19, 59, tzinfo=dt.timezone.utc)


def append(spark, log, rows):
    """Add records (topic, partition, offset, value) to a log."""
    full = [(t, p, o, START + dt.timedelta(seconds=o), None, v) for t, p, o, v in rows]
    spark.createDataFrame(full, RECORD).write.mode("append").partitionBy("topic", "partition").parquet(log)


def offsets(rows):
    return sorted((r.partition, r.offset) for r in rows.collect())


def test_a_folder_of_the_archive_gets_one_file_from_all_partitions(spark, scratch_dir):
    log, out = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "out")
    append(spark, log, [("t", p, o, "x") for p in range(6) for o in (5, 6, 7)])
    archive_topics(read_log_stream(spark, log, ["t"]), out)
    files = [f for _, _, names in os.walk(f"{out}/data") for f in names if f.endswith(".txt")]
    assert len(files) == 1 and read_archive(spark, out).count() == 18


# --------------------------------------------------------------- consuming ---

def test_tasks_follow_the_records_and_not_the_gaps_between_offsets(spark, scratch_dir):
    log = os.path.join(scratch_dir, "log")
    rows = [("t", 0, o + k * 10**9, str(o)) for k in range(3) for o in range(20)]
    append(spark, log, rows)
    records = read_log(spark, log, ["t"])
    assert records.rdd.getNumPartitions() <= len(rows)
    assert offsets(records) == sorted((p, o) for _, p, o, _ in rows)


# --------------------------------------------------------------- archiving ---

def test_archive_keeps_every_record_as_it_is(spark, scratch_dir):
    log, out = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "out")
    values = ["plain", "", None, " two\nlines \r\n", '{"json": "\\n"}', "  é", "\x00\x1f", "null"]
    first = [("a:b", 0, i, v) for i, v in enumerate(values)] + [("t", 1, 0, "x")]
    append(spark, log, first)
    archive_topics(read_log_stream(spark, log, []), out)
    later = [("t", 1, 1, "y"), ("t", 2, 0, "of a new partition")]
    append(spark, log, later)
    archive_topics(read_log_stream(spark, log, []), out)                  # goes on where it stopped
    archive_topics(read_log_stream(spark, log, []), out)                  # nothing new
    rows = read_archive(spark, out).collect()
    assert sorted((r.topic, r.partition, r.offset, str(r.value)) for r in rows) == sorted(
        (t, p, o, str(v)) for t, p, o, v in first + later)
    assert {r.value for r in rows if r.topic == "a:b"} == set(values)
    assert {(r.day, r.bucket) for r in rows if r.offset == 0} == {("24-01-01", "1010")}
    assert {(r.day, r.bucket) for r in rows if r.offset > 0} == {("24-01-01", "1020")}
    reached = {(r.topic, r.partition): r.offset for r in positions(spark, out).read().collect()}
    assert reached == {("a:b", 0): len(values) - 1, ("t", 1): 1, ("t", 2): 0}
    # Another archive starts from the stored positions.
    append(spark, log, [("t", 2, 1, "z")])
    other = os.path.join(scratch_dir, "other")
    archive_topics(read_log_stream(spark, log, [], positions(spark, out).read()), other)
    assert [(r.partition, r.offset, r.value) for r in read_archive(spark, other).collect()] == [(2, 1, "z")]


def test_files_roll_on_lines_and_bytes(spark, scratch_dir):
    df = spark.createDataFrame([("x" * (i % 50),) for i in range(200)], "value string").repartition(1)
    assert lines_per_file(9, 0, 0) == 0 and lines_per_file(9, 5, 0) == 5 and lines_per_file(9, 5, 30) == 3
    assert lines_per_file(99, 5, 30) == 1 and lines_per_file(None, 0, 30) == 30
    for name, limits in {"lines": {"max_records": 30}, "bytes": {"max_bytes": 400}, "both": {"max_records": 3, "max_bytes": 400}}.items():
        out = os.path.join(scratch_dir, name)
        write_rolling_text(df, out, **limits)
        files = [os.path.join(out, f) for f in os.listdir(out) if f.endswith(".txt")]
        lines = [open(f).read().split("\n")[:-1] for f in files]
        assert sorted(x for part in lines for x in part) == sorted("x" * (i % 50) for i in range(200))
        assert max(map(len, lines)) <= limits.get("max_records", 200)
        assert max(map(os.path.getsize, files)) <= limits.get("max_bytes", 10_000)


# -------------------------------------------------------------- publishing ---

def deliver(base, number, files):
    """One delivery of log files, as a part file of the table of events: path -> numbered lines."""
    rows = [(path, n, f"{path} line {n}") for path, numbers in files.items() for n in numbers]
    folder = os.path.join(base, "log_events.parquet")
    os.makedirs(folder, exist_ok=True)
    paths, numbers, bodies = (list(c) for c in zip(*rows))
    pq.write_table(pa.table({"spool_file": paths, "line_no": pa.array(numbers, pa.int32()), "body": bodies,
                             "headers": pa.array([[("host", "h")]] * len(rows), pa.map_(pa.string(), pa.string()))}),
                   os.path.join(folder, f"part-{number}.parquet"))
    return {(path, n) for path, n, _ in rows}


def check_topic(rows, want):
    assert {(r.spool_file, r.line_no) for r in rows} == want and len(rows) == len(want)
    assert all(r.body == f"{r.spool_file} line {r.line_no}" for r in rows)
    assert len({(r.partition, r.offset) for r in rows}) == len(rows)
    of_file = collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: r.line_no):
        of_file[r.spool_file].append((r.partition, r.offset))
    for places in of_file.values():
        assert len({p for p, _ in places}) == 1 and places == sorted(places)


def test_files_are_published_once_and_in_order(spark, scratch_dir):
    base, run = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "run")
    want = deliver(base, 0, {f"/spool/{i}.log": [*range(1, 9), 3] for i in range(12)})
    before = log_publish_topic(spark, base, run).collect()
    check_topic(before, want)
    want |= deliver(base, 1, {"/spool/3.log": range(1, 9), "/spool/new.log": [1, 2, 5]})             # delivered again
    want |= deliver(base, 2, {"/spool/3.log": range(7, 12), "/spool/x.log": [4]})                    # grown
    after = log_publish_topic(spark, base, run).collect()
    check_topic(after, want)
    assert set(before) <= set(after)                                      # offsets never change


def test_replayed_batch_publishes_the_same_offsets(spark, scratch_dir):
    base, run = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "run")
    deliver(base, 0, {f"/spool/{i}.log": range(1, 5) for i in range(5)})
    log_publish_topic(spark, base, run)
    want = deliver(base, 1, {f"/spool/{i}.log": range(1, 7) for i in range(7)})
    before = log_publish_topic(spark, base, run).collect()
    check_topic(before, want)
    commits = os.path.join(run, "state", "checkpoint", "commits")
    last = max(f for f in os.listdir(commits) if f.isdigit())
    shutil.move(os.path.join(commits, last), os.path.join(scratch_dir, "lost"))       # as if stopped before the commit
    for name in os.listdir(commits):
        if name.endswith(".crc") and last in name:
            shutil.move(os.path.join(commits, name), os.path.join(scratch_dir, "lost.crc"))
    assert sorted(log_publish_topic(spark, base, run).collect()) == sorted(before)


def test_publishing_the_given_events(spark, sf):
    events = {(r.spool_file, r.line_no): r.body for r in spark.read.parquet(f"{sf}/log_events.parquet").collect()}
    rows = log_publish_topic(spark, sf).collect()
    assert {(r.spool_file, r.line_no): r.body for r in rows} == events and len(rows) == len(events)
    assert {r.partition for r in rows} <= {0, 1, 2}
