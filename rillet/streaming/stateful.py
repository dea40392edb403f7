"""User functions with keyed state on streams (``transformWithStateInPandas``).

A processor's ``init`` is the setup step: it declares its state once per key
group.  State is saved in the state store at every micro-batch and comes back
after a restart from the same checkpoint.  Within a micro-batch a key's
records are sorted by ``seq``; across micro-batches the input must arrive in
``seq`` order per key (true for a log partition or a file stream in arrival
order).  A key's last ``seq`` is part of its state, and a record that comes behind it
stops the stream with an error, since the results already given would be wrong.
Each processor works on whole pandas columns, not record by record.
This path needs the RocksDB state store provider.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from rillet.streaming.runner import require_order

RUNNING_MAX_SCHEMA = "seq long, key string, value long, max_value long, records long"
RUNNING_SUM_SCHEMA = "seq long, key string, value long, total long"
COUNT_WINDOW_SCHEMA = "seq long, key string, n long, readings int, total long"
SEQUENCE_SCHEMA = "seq long, key string, value long"
KEYED_LIST_SCHEMA = "key string, items array<string>, records long"


class InOrderProcessor(StatefulProcessor):
    """A processor that is handed each key's records in ``seq`` order, or stops the stream."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last", "seq long")

    def in_order(self, rows: Iterator[pd.DataFrame]) -> pd.DataFrame:
        """The key's records of this micro-batch, sorted by ``seq``."""
        pdf = pd.concat(list(rows), ignore_index=True).sort_values("seq", kind="stable").reset_index(drop=True)
        self.known = self.last.exists()     # whether an earlier micro-batch had records of this key
        require_order(self.last.get()[0] if self.known else None, int(pdf["seq"].iloc[0]), "seq")
        self.last.update((int(pdf["seq"].iloc[-1]),))
        return pdf

    def close(self) -> None:
        pass


class RunningMaxProcessor(InOrderProcessor):
    """Per record: the key's largest non-null value so far and how many records it has seen."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        super().init(handle)
        self.best = handle.getValueState("best", "value long")
        self.seen = handle.getValueState("seen", "records long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        pdf = self.in_order(rows)
        best = self.best.get()[0] if self.best.exists() else None
        seen = self.seen.get()[0] if self.seen.exists() else 0
        values = pdf["value"].astype("Int64")
        running = values.cummax().ffill()  # a null value keeps the maximum so far
        if best is not None:
            running = running.fillna(best).clip(lower=best)
        out = pd.DataFrame({
            "seq": pdf["seq"].astype("int64").values,
            "key": [key[0]] * len(pdf),
            "value": values.values,
            "max_value": running.astype("Int64").values,
            "records": range(seen + 1, seen + len(pdf) + 1),
        })
        last = running.iloc[-1]
        if not pd.isna(last):
            self.best.update((int(last),))
        self.seen.update((seen + len(pdf),))
        yield out


class RunningSumProcessor(InOrderProcessor):
    """Per record: the key's sum of non-null values so far (null while there is none)."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        super().init(handle)
        self.total = handle.getValueState("total", "total long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        pdf = self.in_order(rows)
        prior = self.total.get()[0] if self.total.exists() else None
        values = pdf["value"].astype("Int64")
        running = values.fillna(0).cumsum() + (prior or 0)
        seen_value = values.notna().cumsum() > 0
        if prior is None:
            running = running.where(seen_value, pd.NA)
        out = pd.DataFrame({"seq": pdf["seq"].astype("int64").values, "key": [key[0]] * len(pdf),
                            "value": values.values, "total": running.astype("Int64").values})
        last = running.iloc[-1]
        if not pd.isna(last):
            self.total.update((int(last),))
        yield out


class CountWindowProcessor(InOrderProcessor):
    """Count windows: on every ``slide``-th record of a key, the sum of its last ``size`` records.

    ``slide == size`` gives tumbling windows; an incomplete last group emits
    nothing.  State: the number of records seen and the last ``size - 1`` values.
    """

    def __init__(self, size: int, slide: int):
        self.size, self.slide = size, slide

    def init(self, handle: StatefulProcessorHandle) -> None:
        super().init(handle)
        self.state = handle.getValueState("window", "seen long, tail array<bigint>")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        pdf = self.in_order(rows)
        seen, tail = (0, [])
        if self.state.exists():
            got = self.state.get()
            seen, tail = int(got[0]), list(got[1] or [])
        values = np.concatenate([np.asarray(tail, dtype="int64"), pdf["value"].astype("int64").to_numpy()])
        cums = np.concatenate([[0], np.cumsum(values)])
        start = seen - len(tail)                   # record number (0-based) of values[0]
        numbers = np.arange(seen + 1, seen + len(pdf) + 1)
        emit = numbers % self.slide == 0
        ends = numbers[emit] - start               # positions after the emitting record in ``values``
        counts = np.minimum(numbers[emit], self.size)
        totals = cums[ends] - cums[ends - counts]
        out = pd.DataFrame({"seq": pdf["seq"].to_numpy()[emit].astype("int64"), "key": key[0],
                            "n": numbers[emit].astype("int64"), "readings": counts.astype("int32"),
                            "total": totals.astype("int64")})
        keep = values[-(self.size - 1):] if self.size > 1 else values[:0]
        self.state.update((seen + len(pdf), [int(v) for v in keep]))
        if len(out):
            yield out


class SequenceDedupProcessor(InOrderProcessor):
    """Keep a record only if its sequence number is above every earlier one of its key."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        super().init(handle)
        self.high = handle.getValueState("high", "value long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        pdf = self.in_order(rows)
        high = self.high.get()[0] if self.high.exists() else None
        values = pdf["value"].astype("int64")
        earlier = values.cummax().shift(1)
        if high is not None:
            earlier = earlier.fillna(high).clip(lower=high)
        keep = earlier.isna() | (values > earlier)
        self.high.update((int(max(values.max(), high if high is not None else values.max())),))
        out = pdf.loc[keep, ["seq"]].assign(key=key[0], value=values[keep].values)
        if len(out):
            yield out[["seq", "key", "value"]]


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark) -> None:
    """Keyed state processors need the RocksDB state store; select it for new queries of this session."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, "") != ROCKSDB_PROVIDER:
        spark.conf.set(key, ROCKSDB_PROVIDER)


class KeyedListProcessor(InOrderProcessor):
    """Keyed list state: append each record's value in arrival order; emit the key's whole list.

    The list is the key's history, so it grows with it; the emitted row holds
    it in full, as keyed list state exposes it.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        super().init(handle)
        self.items = handle.getListState("items", "item string")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        pdf = self.in_order(rows)
        new = [None if pd.isna(v) else str(v) for v in pdf["value"]]
        items = [row[0] for row in self.items.get()] + new if self.known else new
        self.items.appendList([(v,) for v in new])
        yield pd.DataFrame({"key": [key[0]], "items": [items], "records": [len(items)]})


def _apply(stream: DataFrame, key, seq: str, value: str, processor: StatefulProcessor, schema: str) -> DataFrame:
    use_rocksdb_state(stream.sparkSession)
    rows = stream.select(stream[seq].alias("seq"), key.cast("string").alias("key"), stream[value].alias("value"))
    return rows.groupBy("key").transformWithStateInPandas(processor, schema, "append", "None")


def running_max_with_state(stream: DataFrame, key: str, seq: str, value: str) -> DataFrame:
    """Per record: the key's running maximum and record count (append mode)."""
    return _apply(stream, stream[key], seq, value, RunningMaxProcessor(), RUNNING_MAX_SCHEMA)


def running_sum_with_state(stream: DataFrame, key: str, seq: str, value: str) -> DataFrame:
    """Per record: the key's running sum, as a keyed stream sum emits it."""
    return _apply(stream, stream[key], seq, value, RunningSumProcessor(), RUNNING_SUM_SCHEMA)


def count_windows_with_state(stream: DataFrame, key: str, seq: str, value: str, size: int,
                             slide: int) -> DataFrame:
    """Count windows of ``size`` records every ``slide`` records per key (append mode)."""
    return _apply(stream, stream[key], seq, value, CountWindowProcessor(size, slide), COUNT_WINDOW_SCHEMA)


def dedupe_sequence_with_state(stream: DataFrame, key_cols: list[str], seq: str, value: str) -> DataFrame:
    """Records whose ``value`` (a sequence number) exceeds every earlier one of their key.

    The key is the given columns joined into one text key.
    """
    from pyspark.sql import functions as F

    key = F.concat_ws("/", *[stream[c].cast("string") for c in key_cols])
    return _apply(stream, key, seq, value, SequenceDedupProcessor(), SEQUENCE_SCHEMA)


def keyed_list_with_state(stream: DataFrame, key: str, seq: str, value: str) -> DataFrame:
    """Per key and micro-batch: the key's list of values so far, in arrival order (update semantics)."""
    return _apply(stream, stream[key], seq, value, KeyedListProcessor(), KEYED_LIST_SCHEMA)
