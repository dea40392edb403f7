"""Jobs over the student table as stored in Parquet (``students``, ``student_signups``).

The JDBC forms of these jobs (range reads, polling, appends with generated
ids) are in ``rillet.sources.jdbc`` and ``rillet.sinks.jdbc``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.partitioning import replicate_to_shards as replicate
from rillet.session import run_folder
from rillet.sinks.custom import JsonLinesStore, write_with
from rillet.tables import read_table

SHARDS = 4


def replicate_to_shards(spark: SparkSession, base_dir: str, shards: int = SHARDS) -> DataFrame:
    """Every student row copied to each of ``shards`` shards, shard ``i`` in partition ``i``."""
    students = read_table(spark, base_dir, "students")
    return replicate(students, shards).select(F.col("shard").cast("int"), "id", "name", "age")


def signups_to_store(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Write every signup through a user writer holding one store connection per task; read them back."""
    store = folder or run_folder(spark, "custom_sink_writer")
    signups = read_table(spark, base_dir, "student_signups")
    write_with(signups, JsonLinesStore(store))
    return JsonLinesStore(store).read(spark, "seq long, name string, age int, submitted_at timestamp, task int")


REPLICATE_SQL = """
SELECT CAST(s.shard AS INTEGER) AS shard, t.id, t.name, t.age
FROM students t CROSS JOIN range(4) AS s(shard)
"""
