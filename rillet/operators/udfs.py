"""User-defined functions on the Arrow (vectorized) path.

Built-in column expressions come first; these wrappers are for logic that a
column expression cannot state.  All of them run in Python workers over Arrow
batches, never one row per call from the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scalar_function(fn: Callable[[pd.Series], pd.Series], return_type: str | T.DataType) -> Callable[..., Column]:
    """A user mapping, predicate or key function over whole columns, with a declared type."""
    return F.pandas_udf(fn, return_type)


def flat_map(df: DataFrame, fn: Callable[[dict], Iterable[dict]], schema: str) -> DataFrame:
    """Apply a user generator to every record; it may yield any number of output rows.

    Records are handed to ``fn`` one at a time as dicts, inside Arrow batches of
    a partition, and the output is assembled into Arrow batches again.
    """
    out_cols = [f.name for f in T.DataType.fromDDL(schema).fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = [out for rec in pdf.to_dict("records") for out in fn(rec)]
            yield pd.DataFrame(rows, columns=out_cols)

    return df.mapInPandas(run, schema)


def register_table_function(spark, name: str, fn: Callable[..., Iterable[tuple]], schema: str) -> None:
    """Register a user generator as a SQL table function (Arrow-optimized Python UDTF).

    ``fn(*args)`` yields output rows as tuples; SQL can then call it per row,
    e.g. ``SELECT t.file_path, b.* FROM text_lines t, LATERAL name(t.value) b``.
    """
    from pyspark.sql.functions import udtf

    class _Table:
        def eval(self, *args):
            yield from fn(*args)

    spark.udtf.register(name, udtf(_Table, returnType=schema, useArrow=True))


def _fold_lists(keys: list[str], fn: Callable[[dict[str, list]], dict], schema: pa.Schema):
    """Fold each run of rows with equal keys; the last run of a batch waits for the next one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {}
        last = None
        for batch in batches:
            columns = batch.to_pydict()
            start, rows = 0, []
            for at, key in enumerate(zip(*[columns[k] for k in keys])):
                if key != last:
                    if last is not None:
                        rows.append(fn({c: held.get(c, []) + v[start:at] for c, v in columns.items()}))
                    held, start, last = {}, at, key
            for c, v in columns.items():
                held.setdefault(c, []).extend(v[start:])
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)
        if last is not None:
            yield pa.RecordBatch.from_pylist([fn(held)], schema)

    return run


def apply_in_order(df: DataFrame, keys: list[str], order_cols: list[str],
                   fn: Callable[[pd.DataFrame], pd.DataFrame | dict] | Callable[[dict[str, list]], dict], schema: str,
                   lists: bool = False) -> DataFrame:
    """Apply a whole-group user function per key, the group's records in arrival order.

    ``fn`` returns a DataFrame of output rows, or a dict for a single row.  With ``lists`` it is a fold that gets
    the group as a dict of lists, nulls as None, and returns a dict: many small groups take a small part of the
    time that a DataFrame for each would take.

    Rows are hash-partitioned by the keys and sorted within each partition, then
    one Python task walks its partition group by group (a group that spans two
    Arrow batches is carried over), so there is no round trip per group.  A
    group is materialised in memory, so keys should bound the group size (for
    example a key and a time window).
    """
    out_cols = [f.name for f in T.DataType.fromDDL(schema).fields]
    ordered = df.repartition(*keys).sortWithinPartitions(*keys, *order_cols)
    if lists:
        return ordered.mapInArrow(_fold_lists(keys, fn, df.sparkSession.createDataFrame([], schema).toArrow().schema), schema)

    def groups_of(pdf: pd.DataFrame) -> Iterator[pd.DataFrame]:
        rows = []
        for _, group in pdf.groupby(keys, sort=False, dropna=False):
            result = fn(group.reset_index(drop=True))
            if isinstance(result, dict):   # a fold may return one row as a dict
                rows.append(result)
            else:
                yield result
        if rows:
            yield pd.DataFrame(rows, columns=out_cols)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = None
        for pdf in batches:
            if carry is not None:
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if pdf.empty:
                continue
            last = pdf[keys].iloc[-1]
            tail = (pdf[keys] == last).all(axis=1) | (pdf[keys].isna() & last.isna()).all(axis=1)
            carry = pdf[tail]
            done = pdf[~tail]
            if not done.empty:
                yield pd.concat(list(groups_of(done)), ignore_index=True)[out_cols]
        if carry is not None and not carry.empty:
            yield pd.concat(list(groups_of(carry)), ignore_index=True)[out_cols]

    return ordered.mapInPandas(run, schema)
