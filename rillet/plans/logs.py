"""Jobs over events read from a spool folder of web-server logs (``log_events``).

An event has ``headers`` (``host``, ``type``, ``timestamp`` as epoch-ms text)
and a ``body`` (an access-log line).  Files delivered twice repeat their rows
exactly, so events are taken once per ``(spool_file, line_no)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.parsing import parse_access_log, status_and_bytes
from rillet.functions.text import last_folder_name
from rillet.functions.time import MAX_MILLIS, digits_to_long, floor_millis, millis_to_time, utc_date_string, utc_hhmm
from rillet.session import run_folder
from rillet.sinks.files import roll_stream, write_rolling_text
from rillet.sinks.topics import publish_stream
from rillet.sources.log_source import read_log
from rillet.tables import read_table, stream_table

BUCKET_MS = 600_000
# Input files taken per micro-batch.
FILES_PER_TRIGGER = 1000


def log_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "log_events")


def distinct_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per ``(spool_file, line_no)``: a re-delivered file repeats its rows exactly."""
    return log_events(spark, base_dir).dropDuplicates(["spool_file", "line_no"])


def header_time_ms(headers: str = "headers"):
    """The ``timestamp`` header as epoch milliseconds; null unless it is digits that fit a timestamp."""
    ms = digits_to_long(F.col(headers).getItem("timestamp"))
    return F.when(ms <= MAX_MILLIS, ms)


def parsed_access_log(spark: SparkSession, base_dir: str) -> DataFrame:
    p = parse_access_log("body").alias("p")
    return distinct_events(spark, base_dir).select("spool_file", "line_no", "body", p).select(
        "spool_file", "line_no", "body", "p.*")


def log_access_parse(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse access-log bodies into typed fields; bodies that do not parse go to quarantine.

    One write produces both the parsed table (``valid=true``) and the
    quarantine (``valid=false``, with the raw body); the result is read back.
    """
    out = out_dir or run_folder(spark, "log_access_parse")
    parsed_access_log(spark, base_dir).write.partitionBy("valid").parquet(out)
    return spark.read.parquet(out).select(
        "spool_file", "line_no", F.col("valid").cast("boolean"), "client_ip", "request_time", "method",
        "path", "status", "bytes")


def log_bucket_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests, server errors and bytes per log type and 10-minute bucket of header time."""
    e = distinct_events(spark, base_dir)
    t = header_time_ms()
    sb = status_and_bytes("body")
    timed = (e.select(F.col("headers").getItem("type").alias("type"), t.alias("ms"), sb.alias("sb"))
              .filter(F.col("ms").isNotNull()))
    return (timed.groupBy("type", millis_to_time(floor_millis("ms", BUCKET_MS)).alias("bucket_start"))
                 .agg(F.count(F.lit(1)).alias("events"),
                      F.count_if(F.col("sb.status").between(500, 599)).alias("server_errors"),
                      F.coalesce(F.sum("sb.bytes"), F.lit(0)).cast("long").alias("bytes")))


def events_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    e = distinct_events(spark, base_dir)
    return e.select("spool_file", "line_no",
                    F.coalesce(F.col("headers").getItem("type"), F.lit("")).alias("type_dir"), "body")


def log_events_by_type(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Route each event to a folder named after its ``type`` header (as written; empty when missing).

    Bodies are written as text files, one folder per ``type_dir`` value.
    """
    routed = events_by_type(spark, base_dir)
    out = out_dir or run_folder(spark, "log_events_by_type")
    routed.select("type_dir", "body").write.partitionBy("type_dir").text(out)
    return routed


def with_static_header(df: DataFrame, key: str, value) -> DataFrame:
    """Set header ``key`` to ``value`` on events that lack it; an existing entry is kept."""
    h = F.col("headers")
    added = F.map_concat(h, F.create_map(F.lit(key), value))
    return df.withColumn("headers", F.when(F.map_contains_key(h, key), h).otherwise(added))


def log_static_header(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tag every event with a ``type`` header naming its source folder, keeping one already present."""
    e = distinct_events(spark, base_dir)
    return with_static_header(e, "type", last_folder_name("spool_file")).select("spool_file", "line_no", "headers")


def time_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    e = distinct_events(spark, base_dir).withColumn("ms", header_time_ms())
    bucket = floor_millis("ms", BUCKET_MS)
    return e.select("spool_file", "line_no", "ms",
                    utc_date_string(bucket, "yy-MM-dd").alias("day"), utc_hhmm(bucket).alias("bucket"), "body")


def log_time_buckets(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """File events under ``day=yy-MM-dd/bucket=HHmm`` folders of 10-minute buckets, UTC.

    Bodies are written as ``events-*.txt`` files; events without a usable
    time are set aside in a quarantine folder.
    """
    out = out_dir or run_folder(spark, "log_time_buckets")
    # Duplicates are dropped once; the outputs are made from what is written here.
    time_buckets(spark, base_dir).write.parquet(f"{out}/filed")
    filed = spark.read.parquet(f"{out}/filed")
    filed.filter(F.col("ms").isNull()).select("spool_file", "line_no", "body").write.parquet(f"{out}/quarantine")
    kept = filed.filter(F.col("ms").isNotNull())
    write_rolling_text(kept, f"{out}/events", value="body", prefix="events", folders=["day", "bucket"])
    return kept.select("spool_file", "line_no", "day", "bucket", "body")


def log_rolling_files(spark: SparkSession, base_dir: str, max_records: int = 1_000_000, max_bytes: int = 128 << 20) -> DataFrame:
    """Stream log bodies into text files that roll over on a limit of lines or bytes, or with the next trigger.

    Returns one row per written file: ``file``, ``lines`` and ``bytes``.
    """
    out = run_folder(spark, "log_rolling_files")
    roll_stream(stream_table(spark, base_dir, "log_events"), f"{out}/data", f"{out}/checkpoint", "body", "access",
                max_records, max_bytes=max_bytes)
    files = spark.read.option("lineSep", "\n").text(f"{out}/data").select(F.col("_metadata.file_path").alias("file"), "value")
    return files.groupBy("file").agg(F.count(F.lit(1)).alias("lines"),
                                     F.sum(F.octet_length("value") + 1).cast("long").alias("bytes"))


def log_publish_topic(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Collect the lines of spooled log files into the topic ``web_logs``, each once and in file order, and read it back.

    With ``folder``, a run publishes what came since the last one there.
    """
    run = folder or run_folder(spark, "log_publish_topic")
    publish_stream(stream_table(spark, base_dir, "log_events", max_files_per_trigger=FILES_PER_TRIGGER), f"{run}/log", "web_logs",
                   "spool_file", "line_no", "body", f"{run}/state")
    line_no = F.col("headers").getItem("line_no").cast("int")
    return read_log(spark, f"{run}/log", ["web_logs"]).select(
        F.col("key").alias("spool_file"), line_no.alias("line_no"), "partition", "offset", F.col("value").alias("body"))


# ------------------------------------------------------------- DuckDB SQL ---

_DISTINCT = """
WITH e AS (SELECT DISTINCT ON (spool_file, line_no) * FROM log_events)
"""

BY_TYPE_SQL = _DISTINCT + """
SELECT spool_file, line_no, coalesce(headers['type'], '') AS type_dir, body FROM e
"""

STATIC_HEADER_SQL = _DISTINCT + """
SELECT spool_file, line_no,
       CASE WHEN headers['type'] IS NOT NULL THEN headers
            ELSE map_concat(headers, MAP {'type': regexp_extract(spool_file, '([^/]*)/[^/]*$', 1)}) END AS headers
FROM e
"""

TIME_BUCKETS_SQL = _DISTINCT + """
, t AS (SELECT *, CASE WHEN regexp_full_match(headers['timestamp'], '[0-9]+')
                       THEN TRY_CAST(headers['timestamp'] AS BIGINT) END AS ms FROM e)
SELECT spool_file, line_no,
       strftime(make_timestamp(CAST(floor(ms / 600000) AS BIGINT) * 600000 * 1000), '%y-%m-%d') AS day,
       strftime(make_timestamp(CAST(floor(ms / 600000) AS BIGINT) * 600000 * 1000), '%H%M') AS bucket,
       body
FROM t WHERE ms IS NOT NULL
"""

BUCKET_TRAFFIC_SQL = _DISTINCT + """
, t AS (
  SELECT headers['type'] AS type,
         CASE WHEN regexp_full_match(headers['timestamp'], '[0-9]+')
              THEN TRY_CAST(headers['timestamp'] AS BIGINT) END AS ms,
         regexp_extract(body, '^[^"]*"[^"]*" ([0-9]{3}) ([0-9]+)', ['s', 'b']) AS sb
  FROM e
), u AS (
  SELECT type, ms,
         CASE WHEN sb.s <> '' AND TRY_CAST(sb.b AS BIGINT) IS NOT NULL THEN TRY_CAST(sb.s AS INTEGER) END AS status,
         CASE WHEN sb.s <> '' THEN TRY_CAST(sb.b AS BIGINT) END AS bytes
  FROM t WHERE ms IS NOT NULL
)
SELECT type, make_timestamp(CAST(floor(ms / 600000) AS BIGINT) * 600000 * 1000) AS bucket_start,
       count(*) AS events, count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
       CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes
FROM u GROUP BY ALL
"""

ACCESS_PARSE_SQL = _DISTINCT + """
, m AS (
  SELECT spool_file, line_no,
         regexp_extract(body, '^((?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])[.](?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])'
           || '[.](?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])[.](?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])) - - '
           || '\\[([0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\\] '
           || '"([^ "]+) ([^ "]+) ([^ "]+)" ([0-9]{3}) ([0-9]+)',
           ['ip', 't', 'mon', 'method', 'target', 'proto', 'status', 'bytes']) AS g
  FROM e
), p AS (
  SELECT *, TRY_CAST(try_strptime(g.t, '%d/%b/%Y:%H:%M:%S %z') AS TIMESTAMPTZ) AS ts FROM m
), v AS (
  SELECT *, g.ip <> '' AND ts IS NOT NULL AND TRY_CAST(g.bytes AS BIGINT) IS NOT NULL AS ok FROM p
)
SELECT spool_file, line_no, ok AS valid,
       CASE WHEN ok THEN g.ip END AS client_ip,
       CASE WHEN ok THEN CAST(ts AS TIMESTAMP) END AS request_time,
       CASE WHEN ok THEN g.method END AS method,
       CASE WHEN ok THEN regexp_extract(g.target, '^([^?]*)', 1) END AS path,
       CASE WHEN ok THEN TRY_CAST(g.status AS INTEGER) END AS status,
       CASE WHEN ok THEN TRY_CAST(g.bytes AS BIGINT) END AS bytes
FROM v
"""
