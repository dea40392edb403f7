"""A keyed table that streams merge into, one micro-batch at a time.

Layout: ``<path>/batch_id=<n>/`` holds what batch ``n`` wrote and
``<path>/_commits/<n>`` marks it complete.  Reading merges on read: per key,
the row of the latest committed batch.  Writing a batch replaces only that
batch's own folder, so a replayed batch (same id after a failure) changes
nothing, and a batch that failed half-way is invisible until it commits.

* ``upsert``: the batch holds the new values of its keys;
* ``insert_new``: only keys not present in earlier batches are added, so the
  first value of a key wins.

With ``compact_every``, every that many batches the merged table is written
once more as a snapshot (``<path>/_snapshot/<n>/``, marked in
``<path>/_snapshots/<n>``); reads start from the latest snapshot, so the work
per batch stays bounded however long the stream runs.  With ``live``, rows
whose ``live`` column is false (deleted keys) are left out of snapshots.
Without compaction the table is an append-only log of batches (``history``
returns every row).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"


def _fs(path: str):
    from pyarrow import fs

    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path[len("file:"):] if path.startswith("file:") else path


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, keys: list[str], compact_every: int | None = None,
                 live: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.compact_every = compact_every
        self.live = live   # boolean column: rows where it is false are dropped from snapshots

    def _marks(self, folder: str) -> list[int]:
        from pyarrow.fs import FileSelector

        fs, root = _fs(self.path)
        infos = fs.get_file_info(FileSelector(f"{root}/{folder}", allow_not_found=True))
        return sorted(int(i.base_name) for i in infos if i.base_name.isdigit())

    def _mark(self, folder: str, batch_id: int) -> None:
        fs, root = _fs(self.path)
        fs.create_dir(f"{root}/{folder}", recursive=True)
        with fs.open_output_stream(f"{root}/{folder}/{batch_id}") as out:
            out.write(b"")

    def committed(self) -> list[int]:
        return self._marks("_commits")

    def _batch_dir(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH}={batch_id}"

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self._batch_dir(batch_id))
        self._mark("_commits", batch_id)
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.compact(batch_id)

    def _batches(self, ids: list[int]) -> DataFrame:
        rows = self.spark.read.option("basePath", self.path).parquet(*[self._batch_dir(b) for b in ids])
        return rows.withColumn(BATCH, F.col(BATCH).cast("long"))

    def history(self, before: int | None = None) -> DataFrame | None:
        """Committed rows with their ``batch_id``, optionally only from batches before ``before``.

        For a compacted table this starts from the latest snapshot, which holds
        one row per key.
        """
        limit = before if before is not None else float("inf")
        snaps = [s for s in self._marks("_snapshots") if s < limit] if self.compact_every else []
        start = snaps[-1] if snaps else -1
        ids = [b for b in self.committed() if start < b < limit]
        parts = []
        if snaps:
            parts.append(self.spark.read.parquet(f"{self.path}/_snapshot/{start}")
                         .withColumn(BATCH, F.col(BATCH).cast("long")))
        if ids:
            parts.append(self._batches(ids))
        if not parts:
            return None
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def _latest(self, rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in self.keys and c != BATCH]
        latest = F.max_by(F.struct(*values, F.col(BATCH)), F.col(BATCH)).alias("_v")
        return rows.groupBy(*self.keys).agg(latest).select(*self.keys, "_v.*")

    def read(self, before: int | None = None) -> DataFrame | None:
        """The table: per key, the row of the latest committed batch."""
        rows = self.history(before)
        return None if rows is None else self._latest(rows).drop(BATCH)

    def compact(self, batch_id: int) -> None:
        """Write the table as of ``batch_id`` as a snapshot (one row per key)."""
        rows = self.history(before=batch_id + 1)
        if rows is None:
            return
        latest = self._latest(rows)
        if self.live:
            latest = latest.filter(F.col(self.live))
        latest.write.mode("overwrite").parquet(f"{self.path}/_snapshot/{batch_id}")
        self._mark("_snapshots", batch_id)

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        self.write_batch(batch, batch_id)

    def insert_new(self, batch: DataFrame, batch_id: int) -> None:
        earlier = self.history(before=batch_id)
        if earlier is not None:
            batch = batch.join(earlier.select(*self.keys), self.keys, "left_anti")
        self.write_batch(batch, batch_id)
