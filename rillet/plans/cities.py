"""Jobs over keyed values per city (``city_values``: seq, city, value).

City names are compared exactly: a trailing space or U+3000 makes another key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.json import typed_label
from rillet.operators.aggregates import max_by_record
from rillet.operators.ordered import Running, running_aggregates
from rillet.operators.routing import connect_map
from rillet.session import run_folder
from rillet.streaming.runner import run_available
from rillet.streaming.stateful import running_max_with_state
from rillet.tables import read_table, stream_table

# Input files taken per micro-batch.
FILES_PER_TRIGGER = 1000


def city_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "city_values")


def city_running_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every record: the city, the value and the largest value seen so far for that city."""
    out = running_aggregates(city_values(spark, base_dir), ["city"], ["seq"],
                             [Running("max_value", "max", "value")])
    return out.select("seq", "city", "value", "max_value")


def city_max_by(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per city, the whole record with the largest value; the earliest wins a tie."""
    picked = max_by_record(city_values(spark, base_dir), ["city"], "value", "seq", ["seq", "value"])
    return picked.select("city", "seq", "value")


def connect_words_and_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Map words and 64-bit numbers to one labelled text type and merge the two streams."""
    words = read_table(spark, base_dir, "word_tallies")
    numbers = city_values(spark, base_dir)
    return connect_map(
        words, [F.lit("word_tallies").alias("source"), F.col("seq"),
                F.concat(F.lit("String:"), F.col("word")).alias("label")],
        numbers, [F.lit("city_values").alias("source"), F.col("seq"),
                  typed_label("Long", "value").alias("label")])


def city_running_max_stateful(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """A user stateful function over the city stream: running maximum and record count per city.

    The state (largest value, records seen) lives in the stream's state store
    and survives restarts from the same checkpoint.
    """
    run = folder or run_folder(spark, "custom_stateful_function")
    stream = stream_table(spark, base_dir, "city_values", max_files_per_trigger=FILES_PER_TRIGGER)
    out = running_max_with_state(stream, "city", "seq", "value").withColumnRenamed("key", "city")
    run_available(out, run)
    return spark.read.parquet(f"{run}/data").select("seq", "city", "value", "max_value", "records")


# ------------------------------------------------------------- DuckDB SQL ---

RUNNING_MAX_SQL = """
SELECT seq, city, value,
       max(value) OVER (PARTITION BY city ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_value
FROM city_values
"""

RUNNING_MAX_STATEFUL_SQL = """
SELECT seq, city, value,
       max(value) OVER (PARTITION BY city ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_value,
       count(*) OVER (PARTITION BY city ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS records
FROM city_values
"""

MAX_BY_SQL = """
SELECT city, seq, value FROM city_values WHERE value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city ORDER BY value DESC, seq ASC) = 1
"""

CONNECT_SQL = """
SELECT 'word_tallies' AS source, seq, 'String:' || word AS label FROM word_tallies
UNION ALL
SELECT 'city_values' AS source, seq, 'Long:' || coalesce(CAST(value AS VARCHAR), 'null') AS label FROM city_values
"""
