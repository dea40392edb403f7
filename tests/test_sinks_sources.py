"""Round trips through the file sinks and sources, on rows built here."""

import collections
import gzip
import os

from pyspark.sql import functions as F

from rillet.plans.text import word_count_folder, write_lines_read_back
from rillet.sinks.custom import JsonLinesStore, write_with
from rillet.sinks.files import read_text_with_files, write_rolling_text

WORDS = ["hello", "shell", "jack", "hello jack", "hello hello ross shell"]


def test_text_files_round_trip_one_and_two_files(spark, scratch_dir):
    df = spark.createDataFrame([(w,) for w in WORDS + ["", "  x  "]], "value string")
    for n in (1, 2):
        back = write_lines_read_back(spark, df, "value", n, os.path.join(scratch_dir, f"out{n}"))
        rows = back.collect()
        assert collections.Counter(r.value for r in rows) == collections.Counter(WORDS + ["", "  x  "])
        per_file = collections.Counter(r.file_no for r in rows)
        assert sorted(per_file) == list(range(n)) and all(c > 0 for c in per_file.values())


def test_word_count_over_plain_and_gzip_files(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    os.makedirs(os.path.join(src, "sub"))
    with open(os.path.join(src, "a.txt"), "w") as f:
        f.write("\n".join(WORDS[:3]) + "\n")
    with gzip.open(os.path.join(src, "sub", "b.txt.gz"), "wt") as f:
        f.write("\n".join(WORDS[3:]) + "\n")
    counts = word_count_folder(spark, src, os.path.join(scratch_dir, "out"))
    assert dict((r.word, r["count"]) for r in counts.collect()) == {"hello": 4, "shell": 2, "jack": 2, "ross": 1}
    written = sorted(r.value for r in spark.read.text(os.path.join(scratch_dir, "out")).collect())
    assert written == sorted(["hello\t4", "shell\t2", "jack\t2", "ross\t1"])


def test_rolling_files_roll_on_lines(spark, scratch_dir):
    rows = [(f"line-{i:03d}\r\u2028", "d1" if i % 2 else "d2") for i in range(100)]
    df = spark.createDataFrame(rows, "value string, day string").repartition(1)
    out = os.path.join(scratch_dir, "roll")
    write_rolling_text(df, out, prefix="events", max_records=10, folders=["day"])
    back = read_text_with_files(spark, out, line_sep="\n").collect()
    assert sorted(r.value for r in back) == sorted(v for v, _ in rows)
    per_file = collections.Counter(r.file_path for r in back)
    assert all(name.split("/")[-1].startswith("events-") and name.endswith(".txt") for name in per_file)
    assert sorted(per_file.values()) == [10] * 10
    assert {p.split("/")[-2] for p in per_file} == {"day=d1", "day=d2"}


def test_custom_writer_one_file_per_task(spark, scratch_dir):
    df = spark.createDataFrame([(i, f"n{i}") for i in range(20)], "seq long, name string").repartition(3)
    store = JsonLinesStore(os.path.join(scratch_dir, "store"))
    write_with(df, store)
    back = store.read(spark, "seq long, name string, task int")
    assert sorted(r.seq for r in back.collect()) == list(range(20))
    files = [f for f in os.listdir(os.path.join(scratch_dir, "store")) if f.endswith(".jsonl")]
    assert len(files) == 3
    assert back.select("task").distinct().count() == 3
    assert back.filter(F.col("name").isNull()).count() == 0


def test_values_and_sequences(spark):
    from rillet.sources.values import from_values, sequence

    seq = sequence(spark, 1, 100, num_partitions=4)
    assert seq.count() == 100 and seq.agg(F.sum("value")).first()[0] == 5050
    kept = sequence(spark, 0, 100).filter(F.col("value") > 10)
    assert kept.count() == 90
    rows = from_values(spark, [("beer", 3), ("diaper", None)], "product string, amount int")
    assert rows.schema.simpleString() == "struct<product:string,amount:int>"
    assert [tuple(r) for r in rows.collect()] == [("beer", 3), ("diaper", None)]


def test_partitioned_log_source_resumes_and_splits_ranges(spark, scratch_dir):
    import datetime as dt

    from rillet.sources.log_source import PartitionedLogSource, read_log_stream
    from rillet.streaming.runner import run_available

    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [("t", p, o, base + dt.timedelta(seconds=o), None, f"v{p}-{o}") for p in (0, 1) for o in range(0, 40, 3)]
    log = os.path.join(scratch_dir, "log")
    records = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, "
                                          "key string, value string")
    records.filter("offset < 20").write.partitionBy("topic", "partition").parquet(log)
    stored = spark.createDataFrame([("t", 0, 6)], "topic string, partition int, offset long")
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    run_available(read_log_stream(spark, log, ["t"], stored), out, checkpoint=ckpt)
    records.filter("offset >= 20").write.mode("append").partitionBy("topic", "partition").parquet(log)
    run_available(read_log_stream(spark, log, ["t"], stored), out, checkpoint=ckpt)
    got = sorted((r.partition, r.offset) for r in spark.read.parquet(f"{out}/data").collect())
    assert got == sorted((p, o) for _, p, o, *_ in rows if not (p == 0 and o <= 6))
    spark.dataSource.register(PartitionedLogSource)
    split = (spark.read.format("rillet_log").option("path", log).option("topics", "t")
             .option("maxOffsetsPerTask", "10").load())
    assert split.count() == len(rows) and split.select(F.spark_partition_id()).distinct().count() >= 8


def test_publish_to_file_backed_topic_round_trip(spark, scratch_dir):
    from rillet.sinks.topics import publish, round_robin, topic_rows

    df = spark.createDataFrame([(i, f"line {i}") for i in range(30)], "seq long, text string").repartition(1)
    rows = topic_rows(df, "out", F.col("text"), key=F.col("seq"), partition=round_robin(3))
    folder = os.path.join(scratch_dir, "topic")
    publish(rows, folder=folder)
    back = spark.read.parquet(folder).collect()
    assert sorted(r.value for r in back) == sorted(f"line {i}" for i in range(30))
    assert collections.Counter(r.partition for r in back) == {0: 10, 1: 10, 2: 10}
    assert {r.topic for r in back} == {"out"}


def test_rolling_text_stream_keeps_every_batch(spark, scratch_dir):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from rillet.sinks.files import roll_stream

    src = os.path.join(scratch_dir, "in")
    os.makedirs(src)
    for i in range(3):
        pq.write_table(pa.table({"body": [f"b{i}-{j}" for j in range(25)]}), os.path.join(src, f"p{i}.parquet"))
    out = os.path.join(scratch_dir, "out")
    stream = spark.readStream.schema("body string").option("maxFilesPerTrigger", "1").parquet(src)
    query = roll_stream(stream, f"{out}/data", f"{out}/checkpoint", "body", "access", max_records=10)
    assert len(query.recentProgress) >= 3
    back = read_text_with_files(spark, f"{out}/data").collect()
    assert sorted(r.value for r in back) == sorted(f"b{i}-{j}" for i in range(3) for j in range(25))
    assert {r.file_path.split("/")[-2] for r in back} == {"batch=0", "batch=1", "batch=2"}
    assert all(r.file_path.split("/")[-1].startswith("access-") for r in back)


def test_custom_writer_on_a_stream(spark, scratch_dir):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from rillet.sinks.custom import write_stream_with

    src = os.path.join(scratch_dir, "in")
    os.makedirs(src)
    for i in range(2):
        pq.write_table(pa.table({"seq": list(range(i * 10, i * 10 + 10)), "name": [f"n{j}" for j in range(10)]}),
                       os.path.join(src, f"p{i}.parquet"))
    stream = spark.readStream.schema("seq long, name string").option("maxFilesPerTrigger", "1").parquet(src)
    store = JsonLinesStore(os.path.join(scratch_dir, "store"))
    write_stream_with(stream, store, os.path.join(scratch_dir, "ckpt"))
    back = store.read(spark, "seq long, name string, task int")
    assert sorted(r.seq for r in back.collect()) == list(range(20))
    files = [f for f in os.listdir(os.path.join(scratch_dir, "store")) if f.endswith(".jsonl")]
    assert {f.split("-")[1] for f in files} == {"000000", "000001"}   # one epoch per micro-batch
