"""User-defined writers with one connection per task.

A writer has ``open(partition_id, epoch_id)``, ``process(row)`` and
``close(error)``, the shape Spark's ``foreach`` sink uses.  ``write_with``
runs such a writer over a batch DataFrame (one ``open`` per partition) and
``write_stream_with`` over a stream (one ``open`` per partition and epoch).

``JsonLinesStore`` is an example store: a folder on shared storage where each
connection writes one file of JSON lines, first under a temporary name and
renamed on a clean close, so a failed task leaves no visible partial file.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def write_with(df: DataFrame, writer) -> None:
    """Run ``writer`` over every partition of a batch DataFrame."""

    def run(rows) -> None:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        pid = ctx.partitionId() if ctx is not None else 0
        if not writer.open(pid, 0):
            return
        try:
            for row in rows:
                writer.process(row)
        except Exception as exc:
            writer.close(exc)
            raise
        writer.close(None)

    df.foreachPartition(run)


def write_stream_with(stream: DataFrame, writer, checkpoint: str) -> StreamingQuery:
    """Run ``writer`` over every micro-batch of a stream until the available input is consumed."""
    query = (stream.writeStream.foreach(writer).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def _json_value(v):
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return str(v)


class JsonLinesStore:
    """A folder of JSON-lines files; one file per (partition, epoch) connection."""

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")
        self._out = None

    def _fs(self):
        from pyarrow import fs

        if "://" in self.folder:
            return fs.FileSystem.from_uri(self.folder)
        path = self.folder[len("file:"):] if self.folder.startswith("file:") else self.folder
        return fs.LocalFileSystem(), path

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self.fs, root = self._fs()
        self.fs.create_dir(root, recursive=True)
        name = f"part-{epoch_id:06d}-{partition_id:05d}.jsonl"
        self.final = f"{root}/{name}"
        self.temp = f"{root}/.{name}.{uuid.uuid4().hex[:8]}.tmp"
        self.partition_id = partition_id
        self._out = self.fs.open_output_stream(self.temp)
        return True

    def process(self, row) -> None:
        record = row.asDict()
        record["task"] = self.partition_id
        self._out.write((json.dumps(record, default=_json_value, ensure_ascii=False) + "\n").encode("utf-8"))

    def close(self, error) -> None:
        self._out.close()
        if error is None:
            self.fs.move(self.temp, self.final)
        else:
            self.fs.delete_file(self.temp)

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        return spark.read.schema(schema).option("pathGlobFilter", "*.jsonl").json(self.folder)
