"""Text file sinks, by Spark's own text writer.

``write_text_files`` writes one line per record into part files of a folder;
``write_rolling_text`` adds a file name prefix, limits of lines and bytes per file and
sub-folders named by column values; ``roll_stream`` does so on a stream, where
the trigger interval is the time limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.streaming.runner import run_batches


def write_text_files(df: DataFrame, value: str, path: str, num_files: int | None = None,
                     mode: str = "errorifexists") -> None:
    """Write one line per record into a folder (never a bare file), in ``num_files`` files."""
    lines = df.select(F.col(value).cast("string").alias("value"))
    if num_files:
        lines = lines.repartition(num_files)
    lines.write.mode(mode).text(path)


def read_text_with_files(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """Lines of every file under ``path`` with the file they came from (gzip by extension).

    Lines end at any of the usual line ends, or only at ``line_sep`` if it is given.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if line_sep:
        reader = reader.option("lineSep", line_sep)
    return (reader.text(path)
            .select(F.col("_metadata.file_path").alias("file_path"),
                    F.col("_metadata.file_name").alias("file_name"), "value"))


def lines_per_file(longest: int | None, max_records: int = 0, max_bytes: int = 0) -> int:
    """How many lines keep a file within both limits, given the bytes of the longest line (0: no limit).

    Spark's writer counts lines, so the size limit is kept by a count: as many as fit if all
    were as long as the longest.  A line longer than the limit has a file of its own.
    """
    limits = [max_records] if max_records else []
    if max_bytes:
        limits.append(max(1, max_bytes // ((longest or 0) + 1)))
    return min(limits, default=0)


def write_rolling_text(df: DataFrame, path: str, value: str = "value", prefix: str = "part", max_records: int = 0,
                       folders: list[str] | None = None, mode: str = "errorifexists", max_bytes: int = 0) -> None:
    """Write ``value`` as lines into files named ``<prefix>-...txt`` of at most ``max_records`` lines and ``max_bytes`` bytes.

    ``folders`` names columns whose values become sub-folders, ``<column>=<value>``.  With them, the mode
    ``overwrite`` replaces only the folders that get new files.  A limit of 0 is none; with a limit on bytes, ``df`` is
    read once more to find its longest line.
    """
    text = df.select(*(folders or []), F.col(value).cast("string").alias("value"))
    longest = text.agg(F.max(F.octet_length("value"))).first()[0] if max_bytes else None
    writer = text.write.mode(mode)
    if folders:
        writer = writer.partitionBy(*folders).option("partitionOverwriteMode", "dynamic")
    writer.option("mapreduce.output.basename", prefix).option(
        "maxRecordsPerFile", lines_per_file(longest, max_records, max_bytes)).text(path)


def roll_stream(stream: DataFrame, path: str, checkpoint: str, value: str = "value", prefix: str = "part",
                max_records: int = 0, processing_time: str | None = None, max_bytes: int = 0) -> StreamingQuery:
    """Write a stream's lines to files that roll over at a limit of lines or bytes, or with the next trigger.

    Each micro-batch has a folder of its own, ``batch=<n>``, which a replay replaces.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        write_rolling_text(batch, f"{path}/batch={batch_id}", value, prefix, max_records, mode="overwrite", max_bytes=max_bytes)

    return run_batches(stream, write, checkpoint, processing_time=processing_time)
