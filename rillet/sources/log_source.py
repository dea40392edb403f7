"""A parallel, resumable source over a partitioned log kept as files.

Layout: ``<path>/topic=<t>/partition=<p>/`` with Parquet files (or folders of them) that have at
least the columns ``offset``, ``timestamp``, ``key`` and ``value``, and may have ``headers``.  That
is what Spark's ``partitionBy("topic", "partition")`` and ``rillet.sinks.topics.publish_stream``
write.  Each topic partition is read by tasks of its own; the read position is a map
``"topic/partition" -> last offset read``, which Spark stores in the stream checkpoint, so a
restarted query continues after the last committed batch.  Partitions that appear
while the query runs, or between two runs, are picked up at the next trigger and read from their
first record.  End offsets and numbers of records come from Parquet footers, which are read once per file.

Options:

* ``path``, and ``topics`` (comma-separated; all topics when empty);
* ``startingOffsets``: JSON ``{"topic": {"partition": last_processed_offset}}``, stored positions to
  start after;
* ``starting``: where to start in partitions without a stored position, ``earliest`` (default) or
  ``latest``, which skips the records there when the query is first started;
* ``maxOffsetsPerTask`` (default 1,000,000): a partition's offset range is split into tasks of at
  most that many offsets, so a hot partition is read by several tasks.  Of long gaps without a record, as
  compaction leaves them, little is counted, so the number of tasks follows the number of records.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

FORMAT = "rillet_log"
SCHEMA = ("topic string, partition int, offset long, timestamp timestamp, key string, value string, "
          "headers map<string,string>")
EARLIEST, LATEST = "earliest", "latest"
# Offsets that a record counts for at most, itself and the gap beside it.
OFFSETS_PER_RECORD = 16


def _fs(path: str):
    from pyarrow import fs

    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path[len("file:"):] if path.startswith("file:") else path


def _escaped(name: str) -> str:
    """A partition value as Spark writes it in a folder name."""
    return "".join(f"%{ord(c):02X}" if c in '"#%\'*/:=?\\{[]^\x7f' or c < " " else c for c in name)


def _partition_dirs(path: str, topics: list[str]) -> dict[str, str]:
    """``"topic/partition" -> folder`` for every partition folder of the chosen topics."""
    from pyarrow.fs import FileSelector, FileType

    fs, root = _fs(path)
    if not topics:  # every topic of the log
        topics = [unquote(i.base_name.split("=", 1)[1]) for i in fs.get_file_info(FileSelector(root, allow_not_found=True))
                  if i.type == FileType.Directory and i.base_name.startswith("topic=")]
    found = {}
    for t in topics:
        for info in fs.get_file_info(FileSelector(f"{root}/topic={_escaped(t)}", allow_not_found=True)):
            if info.type == FileType.Directory and info.base_name.startswith("partition="):
                found[f"{t}/{info.base_name.split('=', 1)[1]}"] = info.path
    return found


@dataclass(frozen=True)
class _Stretch:
    """Records of one file: their smallest and largest offset, and how many there are."""

    path: str
    first: int
    last: int
    records: int


def _stretches_in_file(fs, path: str) -> list[_Stretch]:
    """One stretch per row group, from the footer's statistics where it has them."""
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    file = pq.ParquetFile(path, filesystem=fs)
    col = file.metadata.schema.to_arrow_schema().get_field_index("offset")
    found = []
    for g in range(file.metadata.num_row_groups):
        group = file.metadata.row_group(g)
        stats = group.column(col).statistics
        if group.num_rows == 0:
            continue
        if stats is not None and stats.has_min_max:
            first, last = stats.min, stats.max
        else:
            first, last = pc.min_max(file.read_row_group(g, columns=["offset"]).column(0)).as_py().values()
        found.append(_Stretch(path, int(first), int(last), group.num_rows))
    return found


class _Footers:
    """What the files of partition folders hold.  Files never change, so each footer is read once."""

    def __init__(self) -> None:
        self.known: dict[str, list[_Stretch]] = {}

    def of(self, folder: str) -> list[_Stretch]:
        from pyarrow.fs import FileSelector

        fs, _ = _fs(folder)
        files = [i.path for i in fs.get_file_info(FileSelector(folder, recursive=True))
                 if i.base_name.endswith(".parquet") and not i.base_name.startswith(("_", "."))]
        for path in files:
            if path not in self.known:
                self.known[path] = _stretches_in_file(fs, path)
        return [s for path in files for s in self.known[path]]

    def end(self, folder: str) -> int:
        return max([-1] + [s.last for s in self.of(folder)])


class _Range(InputPartition):
    """The records of ``files`` with offsets in ``(after, upto]``."""

    def __init__(self, tp: str, files: list[str], after: int, upto: int):
        self.tp, self.files, self.after, self.upto = tp, files, after, upto


def _as_instant(col):
    """Timestamps as UTC microseconds (Parquet may hold nanoseconds or zone-less values)."""
    import pyarrow as pa

    if col.type.tz is None:
        col = col.cast(pa.timestamp(col.type.unit)).cast(pa.timestamp(col.type.unit, tz="UTC"))
    return col.cast(pa.timestamp("us", tz="UTC"))


def _read_range(part: _Range):
    import pyarrow as pa
    import pyarrow.dataset as ds

    fs, _ = _fs(part.files[0])
    topic, partition = part.tp.rsplit("/", 1)
    data = ds.dataset(part.files, format="parquet", filesystem=fs)
    headers = pa.map_(pa.string(), pa.string())
    columns = ["offset", "timestamp", "key", "value"] + [n for n in data.schema.names if n == "headers"]
    cond = (ds.field("offset") > part.after) & (ds.field("offset") <= part.upto)
    for batch in data.to_batches(columns=columns, filter=cond):
        n = batch.num_rows
        if n == 0:
            continue
        yield pa.RecordBatch.from_arrays(
            [pa.array([topic] * n, pa.string()), pa.array([int(partition)] * n, pa.int32()),
             batch.column(0).cast(pa.int64()), _as_instant(batch.column(1)), batch.column(2), batch.column(3),
             batch.column(4).cast(headers) if len(columns) > 4 else pa.nulls(n, headers)],
            names=["topic", "partition", "offset", "timestamp", "key", "value", "headers"])


def _split(tp: str, stretches: list[_Stretch], after: int, upto: int, step: int) -> list[_Range]:
    """Offset range ``(after, upto]`` cut into ranges that count at most ``step`` offsets, each with the files it needs."""
    pieces = []     # last offset, offsets that count
    for s in stretches:
        first, last = max(s.first, after + 1), min(s.last, upto)
        if first > last:
            continue
        span, whole = last - first + 1, s.last - s.first + 1
        counted = min(span, -(-OFFSETS_PER_RECORD * s.records * span // whole))
        width = -(-step * span // counted)
        for at in range(first, last + 1, width):
            end = min(at + width - 1, last)
            pieces.append((end, counted * (end - at + 1) // span))
    cuts, held, previous = [after], 0, after
    for end, counted in sorted(pieces):
        if held + counted > step and previous > cuts[-1]:
            cuts.append(previous)
            held = 0
        held, previous = held + counted, end
    cuts.append(upto)
    ranges = []
    for a, b in zip(cuts[:-1], cuts[1:]):
        files = sorted({s.path for s in stretches if s.first <= b and s.last > a})
        if files:
            ranges.append(_Range(tp, files, a, b))
    return ranges


class _Options:
    def __init__(self, options: dict):
        opts = {k.lower(): v for k, v in options.items()}  # Spark passes option keys lower-cased
        self.step = max(1, int(opts.get("maxoffsetspertask", "1000000")))
        self.path = opts["path"]
        self.topics = [t for t in opts.get("topics", "").split(",") if t]
        stored = json.loads(opts.get("startingoffsets", "{}") or "{}")
        self.stored = {f"{t}/{p}": int(o) for t, parts in stored.items() for p, o in parts.items()}
        self.starting = opts.get("starting", EARLIEST).lower()
        if self.starting not in (EARLIEST, LATEST):
            raise ValueError(f"starting must be {EARLIEST} or {LATEST}, not {self.starting!r}")
        self.footers = _Footers()

    def dirs(self) -> dict[str, str]:
        return _partition_dirs(self.path, self.topics)

    def latest(self) -> dict[str, int]:
        return {tp: max(self.footers.end(d), self.stored.get(tp, -1)) for tp, d in self.dirs().items()}

    def start(self) -> dict[str, int]:
        """The positions that a first run starts after; partitions not named start at their first record."""
        return {**(self.latest() if self.starting == LATEST else {}), **self.stored}

    def ranges(self, start: dict[str, int], end: dict[str, int]) -> list[_Range]:
        """What tasks read to get from the positions ``start`` to ``end``."""
        dirs = self.dirs()
        return [r for tp, upto in sorted(end.items()) if tp in dirs
                for r in _split(tp, self.footers.of(dirs[tp]), int(start.get(tp, -1)), int(upto), self.step)]


class _BatchReader(DataSourceReader):
    def __init__(self, opts: _Options):
        self.opts = opts

    def partitions(self):
        return self.opts.ranges(self.opts.start(), self.opts.latest())

    def read(self, partition):
        return _read_range(partition)


class _StreamReader(DataSourceStreamReader):
    def __init__(self, opts: _Options):
        self.opts = opts

    def initialOffset(self) -> dict:
        return self.opts.start()

    def latestOffset(self) -> dict:
        return self.opts.latest()

    def partitions(self, start: dict, end: dict):
        return self.opts.ranges(start, end)

    def read(self, partition):
        return _read_range(partition)

    def commit(self, end: dict) -> None:
        pass


class PartitionedLogSource(DataSource):
    """``spark.read[Stream].format("rillet_log")``: records of a file-backed partitioned log."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema):
        return _BatchReader(_Options(self.options))

    def streamReader(self, schema):
        return _StreamReader(_Options(self.options))


def starting_offsets(stored: DataFrame, max_rows: int = 100_000) -> str:
    """Stored offsets (one row per topic partition) as the source's ``startingOffsets`` JSON.

    The table is bounded by the number of topic partitions; it is refused
    above ``max_rows``.
    """
    rows = stored.select("topic", "partition", "offset").limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError("too many stored offsets for one query")
    out: dict[str, dict[str, int]] = {}
    for r in rows:
        out.setdefault(r["topic"], {})[str(r["partition"])] = int(r["offset"])
    return json.dumps(out)


def _reader(spark: SparkSession, reader, path: str, topics: list[str], stored: DataFrame | None, starting: str):
    spark.dataSource.register(PartitionedLogSource)
    reader = reader.format(FORMAT).option("path", path).option("topics", ",".join(topics)).option("starting", starting)
    return reader if stored is None else reader.option("startingOffsets", starting_offsets(stored))


def read_log_stream(spark: SparkSession, path: str, topics: list[str], stored: DataFrame | None = None,
                    starting: str = EARLIEST) -> DataFrame:
    """A stream of log records after the stored offsets; partitions without one start at ``starting``."""
    return _reader(spark, spark.readStream, path, topics, stored, starting).load()


def read_log(spark: SparkSession, path: str, topics: list[str], stored: DataFrame | None = None) -> DataFrame:
    """The log records after the stored offsets, as a batch."""
    return _reader(spark, spark.read, path, topics, stored, EARLIEST).load()
