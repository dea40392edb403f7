"""Run streaming queries to completion over the input available now.

A restartable job keeps its read position and state under its checkpoint
folder; running it again with the same folder resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def require_order(last: int | None, first: int, column: str) -> None:
    """Stop a job that needs its input in order when a micro-batch starts before the last one ended."""
    if last is not None and first <= last:
        raise ValueError(f"records must arrive in the order of {column}: {first} came after {last}")


def finished(query: StreamingQuery, timeout_s: float | None) -> StreamingQuery:
    """Wait for the query to end; one that still runs after ``timeout_s`` is stopped and is an error."""
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"the stream was not done after {timeout_s} s; run it again to go on from its checkpoint")
    return query


def run_available(stream: DataFrame, out_dir: str, fmt: str = "parquet", output_mode: str = "append",
                  checkpoint: str | None = None, options: dict[str, str] | None = None,
                  timeout_s: float | None = None) -> StreamingQuery:
    """Write ``stream`` to ``<out_dir>/data`` until the input available now is consumed."""
    writer = (stream.writeStream.format(fmt)
              .option("checkpointLocation", checkpoint or f"{out_dir}/_checkpoint")
              .outputMode(output_mode)
              .trigger(availableNow=True))
    if fmt not in ("memory", "console", "noop"):
        writer = writer.option("path", f"{out_dir}/data")
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    return finished(writer.start(), timeout_s)


def run_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                output_mode: str = "append", timeout_s: float | None = None,
                processing_time: str | None = None) -> StreamingQuery:
    """Hand each micro-batch to ``handle(batch, batch_id)`` until the available input is consumed.

    ``handle`` must be idempotent per ``batch_id``: after a failure the last
    batch is replayed with the same id.
    """
    writer = (stream.writeStream.foreachBatch(handle)
              .option("checkpointLocation", checkpoint)
              .outputMode(output_mode))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    query = writer.start()
    return query if processing_time else finished(query, timeout_s)
