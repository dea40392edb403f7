"""Follow a table that can only be read as a whole: each poll becomes a feed of changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.changelog import snapshot_changes
from rillet.sinks.tables import KeyedTable


class PolledTable:
    """A copy of a table, kept current by the changes between one poll and the next.

    ``folder`` holds the copy and the feed.  The copy remembers the last poll: after a restart the next one is compared
    with it, and a poll that was stopped half-way is taken again under the same number.
    """

    def __init__(self, spark: SparkSession, folder: str, key: str):
        self.key = key
        self._copy = KeyedTable(spark, f"{folder}/copy", [key], compact_every=10, live="live")
        self._feed = KeyedTable(spark, f"{folder}/feed", ["poll_id", key])

    def last_poll(self) -> int:
        return max(self._copy.committed(), default=0)

    def rows(self) -> DataFrame | None:
        """The table as of the last poll; None before the first."""
        found = self._copy.read()
        return None if found is None else found.where("live").drop("live")

    def poll(self, now: DataFrame) -> int:
        """Compare the whole table as it is ``now`` with the copy, add the changes to the feed and apply them."""
        number, before = self.last_poll() + 1, self.rows()
        changes = snapshot_changes(now.limit(0) if before is None else before, now, self.key)
        self._feed.write_batch(changes.withColumn("poll_id", F.lit(number)), number)
        written = self._feed.history(before=number + 1).where(F.col("batch_id") == number).drop("batch_id", "poll_id")
        self._copy.upsert(written.withColumn("live", F.col("change") != "delete").drop("change"), number)
        return number

    def feed(self) -> DataFrame | None:
        """``poll_id``, the key, ``change`` and the values, of every change so far."""
        changes = self._feed.history(before=self.last_poll() + 1)
        return None if changes is None else changes.drop("batch_id")
