"""Streams equal batches however the input is cut, and restarts lose or repeat nothing."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from rillet.sinks.tables import KeyedTable
from rillet.streaming.jobs import checkpointed_word_count, resumable_user_totals, upsert_frequency_sums
from rillet.tables import SCHEMAS


def write_part(folder, name, rows, schema):
    os.makedirs(folder, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(folder, name))


ORDER_SCHEMA = pa.schema([("seq", pa.int64()), ("order_id", pa.string()), ("user_id", pa.int32()),
                          ("money", pa.int32()), ("event_time", pa.int64()),
                          ("ingest_time", pa.timestamp("us", tz="UTC"))])


def orders(n, start=0):
    import datetime as dt

    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    out = []
    for i in range(start, start + n):
        user = 1 if i % 3 == 0 else (None if i % 17 == 0 else 100 + i % 5)
        money = None if i % 11 == 0 else (i * 7) % 101 - 1
        out.append({"seq": i, "order_id": f"o{i}", "user_id": user, "money": money,
                    "event_time": 1_772_409_600_000 + i * 1000, "ingest_time": base + dt.timedelta(seconds=i)})
    return out


def expected_totals(rows):
    seen, totals = set(), {}
    for r in rows:
        if r["seq"] in seen or r["user_id"] is None:
            continue
        seen.add(r["seq"])
        n, s = totals.get(r["user_id"], (0, None))
        m = r["money"]
        totals[r["user_id"]] = (n + 1, s if m is None else (m if s is None else s + m))
    return sorted((u, n, s) for u, (n, s) in totals.items())


def stream_of(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(folder)


def test_resumable_totals_survive_restarts_and_replays(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    rows = orders(40)
    # First leg: two files, one of them holding a replayed delivery of seq 5.
    write_part(src, "p0.parquet", rows[:15] + [rows[5]], ORDER_SCHEMA)
    write_part(src, "p1.parquet", rows[15:25], ORDER_SCHEMA)
    table_path, ckpt = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ckpt")
    resumable_user_totals(stream_of(spark, src, SCHEMAS["order_events"]), table_path, ckpt)
    # Restart with more input, including a replay of the last record of the first leg.
    write_part(src, "p2.parquet", [rows[24]] + rows[25:40], ORDER_SCHEMA)
    table = resumable_user_totals(stream_of(spark, src, SCHEMAS["order_events"]), table_path, ckpt)
    got = sorted(tuple(r) for r in table.read().select("user_id", "orders", "money").collect())
    assert got == expected_totals(rows)


def test_replayed_batch_changes_nothing(spark, scratch_dir):
    table = KeyedTable(spark, os.path.join(scratch_dir, "t"), ["k"])
    b0 = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    b1 = spark.createDataFrame([("a", 5)], "k string, v int")
    table.upsert(b0, 0)
    table.upsert(b1, 1)
    table.upsert(b1, 1)
    assert sorted(tuple(r) for r in table.read().collect()) == [("a", 5), ("b", 2)]
    firsts = KeyedTable(spark, os.path.join(scratch_dir, "f"), ["k"])
    firsts.insert_new(b0, 0)
    firsts.insert_new(spark.createDataFrame([("a", 9), ("c", 3)], "k string, v int"), 1)
    firsts.insert_new(spark.createDataFrame([("a", 9), ("c", 3)], "k string, v int"), 1)
    assert sorted(tuple(r) for r in firsts.read().collect()) == [("a", 1), ("b", 2), ("c", 3)]


TEXT_SCHEMA = pa.schema([("file_path", pa.string()), ("line_no", pa.int32()), ("value", pa.string())])


def test_checkpointed_word_count_equals_batch(spark, scratch_dir):
    src = os.path.join(scratch_dir, "lines")
    lines = ["hello world", "hello  hello", "", "  ", "Hello café", "bug here", "world"]
    rows = [{"file_path": "/f", "line_no": i + 1, "value": v} for i, v in enumerate(lines)]
    for i in range(0, len(rows), 2):
        write_part(src, f"p{i:02d}.parquet", rows[i:i + 2], TEXT_SCHEMA)
    run = os.path.join(scratch_dir, "wc")
    stream = stream_of(spark, src, SCHEMAS["text_lines"])
    table = checkpointed_word_count(stream, f"{run}/table", f"{run}/topic", f"{run}/ckpt")
    got = {r.word: (r["count"], r.message) for r in table.read().collect()}
    expected = {}
    for v in lines:
        for w in (v.rstrip(" ").split(" ") if v.strip(" ") or v == "" else []):
            expected[w] = expected.get(w, 0) + 1
    assert got == {w: (c, f"{w}:::{c}") for w, c in expected.items()}
    messages = spark.read.parquet(f"{run}/topic").select("value").collect()
    assert len(messages) >= len(expected)


def test_upsert_table_equals_grouped_sum(spark, scratch_dir):
    schema = pa.schema([("seq", pa.int64()), ("word", pa.string()), ("frequency", pa.int64())])
    rows = [{"seq": i, "word": w, "frequency": f}
            for i, (w, f) in enumerate([("a", 1), ("b", None), ("a", -1), ("a ", 2), ("b", None), ("c", 5)])]
    src = os.path.join(scratch_dir, "tallies")
    for i, r in enumerate(rows):
        write_part(src, f"p{i}.parquet", [r], schema)
    table = upsert_frequency_sums(stream_of(spark, src, SCHEMAS["word_tallies"]),
                                  os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "c"))
    got = sorted(tuple(r) for r in table.read().select("word", "frequency", "updated_seq").collect())
    assert got == [("a", 0, 2), ("a ", 2, 3), ("b", None, 4), ("c", 5, 5)]
    assert spark.read.parquet(os.path.join(scratch_dir, "t")).select(F.col("batch_id")).distinct().count() == 6


def test_changelog_stream_equals_batch_however_cut(spark, scratch_dir):
    from rillet.operators.changelog import retract_changelog
    from rillet.streaming.windows import changelog_stream

    schema = pa.schema([("seq", pa.int64()), ("word", pa.string()), ("frequency", pa.int64())])
    words = [("Hello", 1), ("World", 1), ("Hello", 1), ("Hello", None), ("World", -1), ("x ", None),
             ("Hello", 0), ("x ", 2), ("World", 1), ("Hello", 1)]
    rows = [{"seq": i * 10, "word": w, "frequency": f} for i, (w, f) in enumerate(words)]
    src = os.path.join(scratch_dir, "tallies")
    for name, part in (("a", rows[:3]), ("b", rows[3:4]), ("c", rows[4:9]), ("d", rows[9:])):
        # One new file per run, so files arrive in order; every run restarts from the checkpoint.
        write_part(src, f"{name}.parquet", part, schema)
        out = changelog_stream(stream_of(spark, src, SCHEMAS["word_tallies"]), "word", "seq", "frequency",
                               os.path.join(scratch_dir, "totals"), os.path.join(scratch_dir, "changes"),
                               os.path.join(scratch_dir, "ckpt"))
    got = sorted(tuple(r) for r in out.history().select("seq", "is_add", "word", "frequency").collect())
    batch = spark.createDataFrame([(r["seq"], r["word"], r["frequency"]) for r in rows],
                                  "seq long, word string, frequency long")
    expected = sorted(tuple(r) for r in retract_changelog(batch, "word", "seq", "frequency").collect())
    assert got == expected
    assert (20, False, "Hello", 1) in got and (20, True, "Hello", 2) in got


def test_stateful_processors_carry_state_across_batches_and_restarts(spark, scratch_dir):
    from rillet.operators.windows import count_window_sliding
    from rillet.streaming.runner import run_available
    from rillet.streaming.stateful import count_windows_with_state, running_sum_with_state

    schema = pa.schema([("seq", pa.int64()), ("k", pa.string()), ("v", pa.int64())])
    keys = ["9", "9", "1", "9", "9", "9", "1", "9", "2", "9", "9", "1", "9", "9", "9", "9", "1", "9"]
    rows = [{"seq": i, "k": k, "v": (i * 5) % 7 - 1} for i, k in enumerate(keys)]
    rows[3]["v"] = None
    src = os.path.join(scratch_dir, "in")
    spark_schema = "seq long, k string, v long"
    out_w, out_s = os.path.join(scratch_dir, "w"), os.path.join(scratch_dir, "s")
    legs = [rows[:5], rows[5:6], rows[6:13], rows[13:]]
    for i, leg in enumerate(legs):
        # One new file per run, so files arrive in order; every run restarts from the checkpoints.
        write_part(src, f"p{i}.parquet", leg, schema)
        windows = count_windows_with_state(
            stream_of(spark, src, spark_schema).filter(F.col("v").isNotNull()), "k", "seq", "v", 5, 3)
        run_available(windows, out_w)
        run_available(running_sum_with_state(stream_of(spark, src, spark_schema), "k", "seq", "v"), out_s)
    batch = spark.createDataFrame([(r["seq"], r["k"], r["v"]) for r in rows], spark_schema)
    expected = sorted(tuple(r) for r in count_window_sliding(batch.filter(F.col("v").isNotNull()),
                                                             "k", "seq", "v", 5, 3, num_chunks=3).collect())
    got = sorted(tuple(r) for r in spark.read.parquet(f"{out_w}/data")
                 .select("seq", "key", "readings", "total").collect())
    assert got == expected
    totals, model = {}, []
    for r in rows:
        if r["v"] is not None:
            totals[r["k"]] = totals.get(r["k"], 0) + r["v"]
        model.append((r["seq"], r["k"], totals.get(r["k"])))
    got_sums = sorted(tuple(r) for r in spark.read.parquet(f"{out_s}/data").select("seq", "key", "total").collect())
    assert got_sums == sorted(model)


def test_native_window_stream_is_insert_only_and_bounded_by_batch(spark, sf):
    import duckdb

    from rillet.plans.streams import order_window_stats_stream

    got = order_window_stats_stream(spark, sf).collect()
    keys = [(r.user_id, r.window_start) for r in got]
    assert len(keys) == len(set(keys)) and keys
    exact = {(u, w): n for u, w, n in duckdb.sql(
        f"""SELECT user_id, make_timestamp(CAST(floor(event_time / 5000) AS BIGINT) * 5000000), count(DISTINCT seq)
            FROM '{sf}/order_events.parquet' WHERE user_id IS NOT NULL AND event_time IS NOT NULL
            GROUP BY ALL""").fetchall()}
    assert {(r.user_id, r.window_start): r.order_count for r in got} == exact


def test_compacted_table_reads_the_same(spark, scratch_dir):
    plain = KeyedTable(spark, os.path.join(scratch_dir, "plain"), ["k"])
    compacted = KeyedTable(spark, os.path.join(scratch_dir, "compacted"), ["k"], compact_every=2)
    for b in range(5):
        batch = spark.createDataFrame([(f"k{(b + i) % 3}", b * 10 + i) for i in range(2)], "k string, v int")
        plain.upsert(batch, b)
        compacted.upsert(batch, b)
    assert compacted._marks("_snapshots") == [1, 3]
    assert sorted(tuple(r) for r in compacted.read().collect()) == sorted(tuple(r) for r in plain.read().collect())
    assert sorted(tuple(r) for r in compacted.read(before=3).collect()) == \
        sorted(tuple(r) for r in plain.read(before=3).collect())
    firsts = KeyedTable(spark, os.path.join(scratch_dir, "firsts"), ["k"], compact_every=2)
    batches = [[("k0", 0)], [("k1", 1), ("k0", 101)], [("k2", 2), ("k0", 102)], [("k1", 103), ("k0", 103)]]
    for b, rows in enumerate(batches):   # one row per key within a batch, as callers guarantee
        firsts.insert_new(spark.createDataFrame(rows, "k string, v int"), b)
    assert sorted(tuple(r) for r in firsts.read().collect()) == [("k0", 0), ("k1", 1), ("k2", 2)]


def test_ingest_time_windows_keep_every_reading(spark, sf):
    import duckdb

    from rillet.plans.streams import sensor_sessions_stream, sensor_tumbling_ingest_stream

    total = duckdb.sql(f"""SELECT sum(TRY_CAST(trim(split_part(line, ',', 2), ' ') AS INTEGER))
                           FROM '{sf}/sensor_lines.parquet'
                           WHERE len(string_split(line, ',')) >= 2
                             AND regexp_full_match(trim(split_part(line, ',', 2), ' '), '[+-]?[0-9]+')""").fetchall()[0][0]
    windows = sensor_tumbling_ingest_stream(spark, sf).collect()
    assert windows and sum(r.total_count for r in windows) == total
    sessions = sensor_sessions_stream(spark, sf).collect()
    assert sessions and all(r.session_end > r.session_start for r in sessions)
    assert sum(r.total_count for r in sessions) == total


def test_stream_table_reads_file_and_folder_layouts(spark, scratch_dir):
    from rillet.streaming.runner import run_available
    from rillet.tables import stream_table

    rows = [{"seq": i, "word": f"w{i % 3}", "frequency": i} for i in range(9)]
    schema = pa.schema([("seq", pa.int64()), ("word", pa.string()), ("frequency", pa.int64())])
    single = os.path.join(scratch_dir, "single")
    write_part(single, "word_tallies.parquet", rows, schema)
    write_part(single, "other.parquet", rows[:2], schema)   # another table beside it is not read
    folder = os.path.join(scratch_dir, "folder")
    for i in range(3):
        write_part(os.path.join(folder, "word_tallies.parquet"), f"part-{i}.parquet", rows[i * 3:(i + 1) * 3], schema)
    for base in (single, folder):
        out = os.path.join(scratch_dir, "out-" + os.path.basename(base))
        run_available(stream_table(spark, base, "word_tallies", max_files_per_trigger=1), out)
        assert sorted(r.seq for r in spark.read.parquet(f"{out}/data").collect()) == list(range(9))


def test_exact_window_stream_equals_batch_across_batches(spark, sf, scratch_dir):
    from rillet.plans.orders import order_window_stats
    from rillet.streaming.jobs import dedupe_by_seq
    from rillet.streaming.lateness import all_windows, exact_window_stream

    table = pq.read_table(os.path.join(sf, "order_events.parquet")).sort_by("seq")
    src, run = os.path.join(scratch_dir, "orders"), os.path.join(scratch_dir, "run")
    os.makedirs(src)
    cuts = [0, table.num_rows // 5, table.num_rows // 2, table.num_rows * 3 // 4, table.num_rows]
    for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
        # One new file per run, in arrival order; every run restarts from the checkpoint.
        pq.write_table(table.slice(a, b - a), os.path.join(src, f"part-{i}.parquet"))
        stream = dedupe_by_seq(stream_of(spark, src, SCHEMAS["order_events"]))
        fired, open_windows, _ = exact_window_stream(stream, "user_id", "seq", "event_time", "money", 5000, 5000,
                                                     run)
    got = all_windows(fired, open_windows).select(
        "user_id", F.timestamp_millis("window_start_ms").alias("window_start"), "records", "largest", "smallest")
    expected = order_window_stats(spark, sf).select("user_id", "window_start", "order_count", "max_money", "min_money")
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in expected.collect())
    assert fired.history().count() > 0


def test_exact_lateness_stream_and_side_output_equal_batch(spark, sf, scratch_dir):
    from rillet.plans.orders import order_too_late_records, order_windows_allowed_lateness
    from rillet.streaming.jobs import dedupe_by_seq
    from rillet.streaming.lateness import all_windows, exact_window_stream

    table = pq.read_table(os.path.join(sf, "order_events.parquet")).sort_by("seq")
    src, run = os.path.join(scratch_dir, "orders"), os.path.join(scratch_dir, "run")
    os.makedirs(src)
    cuts = [0, table.num_rows // 3, table.num_rows * 2 // 3, table.num_rows]
    for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
        # One new file per run, in arrival order; every run restarts from the checkpoint.
        pq.write_table(table.slice(a, b - a), os.path.join(src, f"part-{i}.parquet"))
        stream = dedupe_by_seq(stream_of(spark, src, SCHEMAS["order_events"]))
        fired, open_windows, too_late = exact_window_stream(stream, "user_id", "seq", "event_time", "money",
                                                            5000, 3000, run, lateness_ms=3000, extra=["order_id"])
    windows = all_windows(fired, open_windows).select(
        "user_id", F.timestamp_millis("window_start_ms").alias("window_start"), "total",
        ((F.col("on_time_records") > 0).cast("long") + F.col("allowed_records")).alias("emissions"))
    expected = order_windows_allowed_lateness(spark, sf).select("user_id", "window_start", "money", "emissions")
    assert sorted(tuple(r) for r in windows.collect()) == sorted(tuple(r) for r in expected.collect())
    late = too_late.history().select("seq", "order_id", "user_id", "money", "event_time")
    assert sorted(tuple(r) for r in late.collect()) == \
        sorted(tuple(r) for r in order_too_late_records(spark, sf).collect())


def test_lateness_classes_stream_equals_batch(spark, sf, scratch_dir):
    from rillet.plans.orders import order_lateness_classes
    from rillet.streaming.jobs import dedupe_by_seq
    from rillet.streaming.lateness import lateness_classes_stream

    table = pq.read_table(os.path.join(sf, "order_events.parquet")).sort_by("seq")
    src, run = os.path.join(scratch_dir, "orders"), os.path.join(scratch_dir, "run")
    os.makedirs(src)
    cuts = [0, table.num_rows // 4, table.num_rows // 2, table.num_rows]
    for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
        # One new file per run, in arrival order; every run restarts from the checkpoint.
        pq.write_table(table.slice(a, b - a), os.path.join(src, f"part-{i}.parquet"))
        classes = lateness_classes_stream(dedupe_by_seq(stream_of(spark, src, SCHEMAS["order_events"])),
                                          "user_id", "seq", "event_time", 5000, 3000, 3000, run)
    got = classes.history().select("seq", "watermark", "class")
    expected = order_lateness_classes(spark, sf).select("seq", "watermark", "class")
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in expected.collect())
