"""Jobs over traffic-sensor socket lines (``sensor_lines``: seq, arrival_time, line).

Lines read ``"<sensor_id>,<count>"``.  Lines that do not parse are set aside
instead of failing the job.  Processing time is the recorded ``arrival_time``
(the clock at ingest); a stream without one is stamped when it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.parsing import parse_id_count
from rillet.operators.series import slot_series
from rillet.operators.windows import (
    count_window_sliding,
    count_window_tumbling,
    keyed_sessions,
    stamp_processing_time,
    window_sum,
)
from rillet.session import run_folder
from rillet.tables import read_table, stream_table


def sensor_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sensor_lines")


def parse_lines(df: DataFrame) -> DataFrame:
    p = parse_id_count("line").alias("p")
    return df.select("*", p).select(*df.columns, "p.valid", "p.sensor_id", "p.count")


def readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed readings: ``seq, arrival_time, sensor_id, count``; unparsable lines skipped."""
    return (parse_lines(sensor_lines(spark, base_dir)).filter("valid")
            .select("seq", "arrival_time", "sensor_id", "count"))


def sensor_line_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse every line; lines that do not parse go, with seq and text, to the quarantine folder.

    One write produces the parsed table (``valid=true``) and the quarantine
    (``valid=false``); the result is read back from both.
    """
    out = run_folder(spark, "sensor_line_parse")
    parse_lines(sensor_lines(spark, base_dir)).write.partitionBy("valid").parquet(out)
    return (spark.read.parquet(out)
            .select("seq", "arrival_time", F.col("valid").cast("boolean"), "sensor_id", "count"))


def sensor_tumbling_5s(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of counts per sensor in 5 s tumbling processing-time windows."""
    r = stamp_processing_time(readings(spark, base_dir), "ptime", recorded="arrival_time")
    return window_sum(r, ["sensor_id"], "ptime", "count", "5 seconds")


def sensor_tumbling_offset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of counts per sensor in 10 s tumbling windows shifted by 5 s."""
    return window_sum(readings(spark, base_dir), ["sensor_id"], "arrival_time", "count", "10 seconds",
                      offset="5 seconds")


def sensor_sliding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of counts per sensor over the last 10 s, every 5 s."""
    return window_sum(readings(spark, base_dir), ["sensor_id"], "arrival_time", "count", "10 seconds",
                      slide="5 seconds")


def sensor_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of counts per sensor over bursts that end after more than 10 s of silence."""
    return keyed_sessions(readings(spark, base_dir), "sensor_id", "arrival_time", 10, "count")


def sensor_count_tumbling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of each full group of 5 consecutive readings per sensor."""
    return count_window_tumbling(readings(spark, base_dir), "sensor_id", "seq", "count", 5)


def sensor_count_sliding(spark: SparkSession, base_dir: str) -> DataFrame:
    """On every third reading of a sensor, the sum of its last five readings."""
    return count_window_sliding(readings(spark, base_dir), "sensor_id", "seq", "count", 5, 3)


def sensor_traffic_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Traffic per sensor in slots of 5 minutes without gaps, with the average over the last hour."""
    series = slot_series(readings(spark, base_dir), "sensor_id", "arrival_time", "count", 300, 12)
    return series.withColumnsRenamed({"total": "total_count", "average": "hour_average"})


def sensor_processing_time_stamp(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the sensor lines and stamp each with the wall-clock time of its micro-batch.

    Returns ``seq, line, arrival_time, processing_time`` read back from the
    stream's output folder.
    """
    from rillet.streaming.runner import run_available

    stream = stamp_processing_time(stream_table(spark, base_dir, "sensor_lines"), "processing_time")
    out = run_folder(spark, "sensor_processing_time_stamp")
    run_available(stream.select("seq", "line", "arrival_time", "processing_time"), out, fmt="parquet")
    return spark.read.parquet(f"{out}/data")


# ------------------------------------------------------------- DuckDB SQL ---

READINGS_SQL = """
WITH p AS (
  SELECT seq, arrival_time, line, string_split(line, ',') AS f FROM sensor_lines
), v AS (
  SELECT seq, arrival_time,
         CASE WHEN len(f) >= 2 AND regexp_full_match(trim(f[2], ' '), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(f[2], ' ') AS INTEGER) END AS cnt,
         f[1] AS sid
  FROM p
), readings AS (
  SELECT seq, arrival_time, sid AS sensor_id, cnt AS count FROM v WHERE cnt IS NOT NULL
)
"""

LINE_PARSE_SQL = READINGS_SQL + """
SELECT seq, CAST(arrival_time AS TIMESTAMP) AS arrival_time, cnt IS NOT NULL AS valid,
       CASE WHEN cnt IS NOT NULL THEN sid END AS sensor_id, cnt AS count
FROM v
"""

TUMBLING_5S_SQL = READINGS_SQL + """
SELECT sensor_id, make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000) AS window_end,
       sum(count)::BIGINT AS total_count
FROM (SELECT *, CAST(floor(epoch_us(arrival_time) / 5000000) AS BIGINT) * 5000000 AS ws FROM readings)
GROUP BY sensor_id, ws
"""

TUMBLING_OFFSET_SQL = READINGS_SQL + """
SELECT sensor_id, make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end,
       sum(count)::BIGINT AS total_count
FROM (SELECT *, CAST(floor((epoch_us(arrival_time) - 5000000) / 10000000) AS BIGINT) * 10000000 + 5000000 AS ws
      FROM readings)
GROUP BY sensor_id, ws
"""

SLIDING_SQL = READINGS_SQL + """
SELECT sensor_id, make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end,
       sum(count)::BIGINT AS total_count
FROM (SELECT *, CAST(floor(epoch_us(arrival_time) / 5000000) AS BIGINT) * 5000000 - k * 5000000 AS ws
      FROM readings, (VALUES (0), (1)) AS t(k))
GROUP BY sensor_id, ws
"""

SESSIONS_SQL = READINGS_SQL + """
, g AS (
  SELECT *, CASE WHEN lag(arrival_time) OVER w IS NULL
                   OR epoch_us(arrival_time) - epoch_us(lag(arrival_time) OVER w) > 10000000
                 THEN 1 ELSE 0 END AS starts
  FROM readings WINDOW w AS (PARTITION BY sensor_id ORDER BY arrival_time, seq)
), s AS (
  SELECT *, sum(starts) OVER (PARTITION BY sensor_id ORDER BY arrival_time, seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid_no FROM g
)
SELECT sensor_id, CAST(min(arrival_time) AS TIMESTAMP) AS session_start,
       CAST(max(arrival_time) + INTERVAL 10 SECOND AS TIMESTAMP) AS session_end,
       count(*) AS readings, sum(count)::BIGINT AS total_count
FROM s GROUP BY sensor_id, sid_no
"""

TRAFFIC_SERIES_SQL = READINGS_SQL + """
, s AS (
  SELECT sensor_id, CAST(floor(epoch_us(arrival_time) / 300000000) AS BIGINT) AS slot, count(*) AS n, sum(count) AS total
  FROM readings GROUP BY ALL
), a AS (SELECT sensor_id, unnest(range(min(slot), max(slot) + 1)) AS slot FROM s GROUP BY sensor_id)
SELECT sensor_id, make_timestamp(slot * 300000000) AS slot_start, coalesce(n, 0) AS readings,
       CAST(coalesce(total, 0) AS BIGINT) AS total_count,
       avg(coalesce(total, 0)) OVER (PARTITION BY sensor_id ORDER BY slot ROWS 11 PRECEDING) AS hour_average
FROM a LEFT JOIN s USING (sensor_id, slot)
"""

COUNT_TUMBLING_SQL = READINGS_SQL + """
, n AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS rn FROM readings)
SELECT sensor_id, CAST((rn - 1) // 5 + 1 AS BIGINT) AS group_no, max(seq) AS last_seq,
       sum(count)::BIGINT AS total_count
FROM n GROUP BY sensor_id, (rn - 1) // 5 + 1 HAVING count(*) = 5
"""

COUNT_SLIDING_SQL = READINGS_SQL + """
, n AS (
  SELECT *, row_number() OVER w AS rn,
         sum(count) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS last5
  FROM readings WINDOW w AS (PARTITION BY sensor_id ORDER BY seq)
)
SELECT seq, sensor_id, CAST(least(rn, 5) AS INTEGER) AS readings, last5::BIGINT AS total_count
FROM n WHERE rn % 3 = 0
"""
