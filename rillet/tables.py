"""Schemas of the input tables and a reader that always applies them.

Schemas are fixed by the jobs, never inferred from the data.  Each table is a
Parquet dataset ``<base_dir>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "order_events": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("user_id", T.IntegerType()),
        T.StructField("money", T.IntegerType()),
        T.StructField("event_time", T.LongType()),
        T.StructField("ingest_time", T.TimestampType()),
    ]),
    "text_lines": T.StructType([
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]),
    "topic_records": T.StructType([
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("producer_id", T.LongType()),
        T.StructField("producer_seq", T.LongType()),
    ]),
    "stored_offsets": T.StructType([
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("saved_at", T.TimestampType()),
    ]),
    "sensor_lines": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("arrival_time", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]),
    "log_events": T.StructType([
        T.StructField("spool_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("headers", T.MapType(T.StringType(), T.StringType())),
        T.StructField("body", T.StringType()),
    ]),
    "city_values": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("value", T.LongType()),
    ]),
    "product_orders": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("channel", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("product", T.StringType()),
        T.StructField("amount", T.IntegerType()),
    ]),
    "word_tallies": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("word", T.StringType()),
        T.StructField("frequency", T.LongType()),
    ]),
    "students": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
    ]),
    "student_signups": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("submitted_at", T.TimestampType()),
    ]),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def _is_folder(path: str) -> bool:
    from pyarrow import fs

    if "://" in path:
        files, local = fs.FileSystem.from_uri(path)
    else:
        files, local = fs.LocalFileSystem(), path[len("file:"):] if path.startswith("file:") else path
    return files.get_file_info(local).type == fs.FileType.Directory


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one input table as a file stream: each new Parquet file is new input.

    A table stored as a folder of part files is streamed from that folder; a
    table stored as one file is picked out of ``base_dir`` by its name.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(base_dir, name)
    if _is_folder(path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
