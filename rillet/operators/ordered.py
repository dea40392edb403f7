"""Running (per-record) aggregates over an arrival order, without hot-key skew.

A keyed stream sum emits the key's total so far for every record.  The batch
form of that is a window ``partitionBy(key).orderBy(seq)``, which puts all
records of a hot key into one task.  These operators split the order into
contiguous, row-balanced *chunks* instead:

1. cut the order column into ``n`` contiguous chunks of about a million rows
   each: at most 256 ranges at approximate quantiles, each split into
   equal-width parts (one small aggregate; the driver gets at most 256 numbers);
2. shuffle the rows once by ``(key, chunk)``; a hot key is spread over ``n``
   chunks;
3. aggregate each ``(key, chunk)`` and run an exclusive prefix over the chunks
   of each key; this table has at most ``n`` rows per key;
4. join the prefix back (co-partitioned, so no second shuffle of the rows) and
   finish with a window inside each ``(key, chunk)``.

With no key the prefix table has ``n`` rows and is broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.session import shuffle_partitions

CHUNK = "_chunk"


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``kind`` is ``sum``, ``max`` or ``count`` of ``column``.

    ``inclusive`` counts the current record; otherwise only earlier records.
    ``sum`` and ``max`` ignore nulls and are null while there is no value;
    ``count`` counts non-null values (all rows when ``column`` is None).
    """

    name: str
    kind: str
    column: str | None = None
    inclusive: bool = True


# Rows per chunk the default aims at: a hot key's share of one chunk then fits a task.
ROWS_PER_CHUNK = 1_000_000
# Ranges cut at quantiles; beyond this count each range is split into equal-width parts,
# which keeps the chunk expression small whatever the number of chunks.
MAX_QUANTILE_RANGES = 256


@dataclass(frozen=True)
class ChunkPlan:
    """``ranges`` are ``(start, width)`` of quantile ranges; each splits into ``parts`` chunks."""

    ranges: list[tuple[int, int]]
    parts: int

    @property
    def chunks(self) -> int:
        return max(1, len(self.ranges)) * self.parts


def plan_chunks(df: DataFrame, order_value: Column, num_chunks: int | None = None,
                rows_per_chunk: int = ROWS_PER_CHUNK, accuracy: int = 10_000) -> ChunkPlan:
    """Choose contiguous, row-balanced ranges of ``order_value`` with one small aggregate.

    The chunk count is ``num_chunks`` or ``rows / rows_per_chunk`` (at least the
    shuffle partition count).  At most ``MAX_QUANTILE_RANGES`` ranges are cut at
    approximate quantiles; each is split into ``parts`` equal-width chunks.  The
    driver receives a bounded number of values.
    """
    parallel = shuffle_partitions(df.sparkSession)
    probe = max(2, min(MAX_QUANTILE_RANGES, num_chunks or MAX_QUANTILE_RANGES))
    probs = [i / probe for i in range(1, probe)]
    row = df.select(order_value.alias("_v")).agg(
        F.percentile_approx("_v", F.array(*[F.lit(p) for p in probs]), accuracy).alias("q"),
        F.count(F.lit(1)).alias("n"), F.min("_v").alias("lo"), F.max("_v").alias("hi")).first()
    if row is None or row["lo"] is None:
        return ChunkPlan([], 1)
    total = num_chunks or max(parallel, -(-int(row["n"]) // rows_per_chunk))
    ranges_wanted = min(total, MAX_QUANTILE_RANGES)
    cuts = sorted({int(v) for v in (row["q"] or [])})
    if ranges_wanted < probe:   # keep every k-th cut when fewer ranges are wanted
        step = probe / ranges_wanted
        cuts = sorted({int(row["q"][int(round(i * step)) - 1]) for i in range(1, ranges_wanted)})
    edges = [int(row["lo"])] + [c for c in cuts if int(row["lo"]) < c <= int(row["hi"])] + [int(row["hi"]) + 1]
    ranges = [(a, max(1, b - a)) for a, b in zip(edges[:-1], edges[1:])]
    parts = max(1, -(-total // len(ranges)))
    return ChunkPlan(ranges, parts)


def chunk_of(value: Column, plan: ChunkPlan) -> Column:
    """Chunk number of ``value``: a balanced tree of comparisons over the quantile ranges,
    then an equal-width split inside the range (codegen-friendly, size independent of data)."""
    ranges = plan.ranges
    if not ranges:
        return F.lit(0)

    def build(lo: int, hi: int) -> Column:
        if lo == hi:
            start, width = ranges[lo]
            if plan.parts == 1:
                return F.lit(lo)
            # In double precision: the product of an offset and the part count can pass 2**63.
            share = (value - F.lit(start)).cast("double") / F.lit(float(width))
            inner = F.floor(share * F.lit(float(plan.parts))).cast("int")
            return F.lit(lo * plan.parts) + F.least(F.greatest(inner, F.lit(0)), F.lit(plan.parts - 1))
        mid = (lo + hi + 1) // 2
        return F.when(value < F.lit(ranges[mid][0]), build(lo, mid - 1)).otherwise(build(mid, hi))

    return build(0, len(ranges) - 1)


def with_chunks(df: DataFrame, order_value: Column, num_chunks: int | None = None) -> DataFrame:
    """Add ``_chunk``: contiguous ranges of ``order_value`` (a long), balanced by rows."""
    return df.withColumn(CHUNK, chunk_of(order_value, plan_chunks(df, order_value, num_chunks)))


def _partial(spec: Running) -> Column:
    if spec.kind == "sum":
        return F.sum(spec.column).alias("_p_" + spec.name)
    if spec.kind == "max":
        return F.max(spec.column).alias("_p_" + spec.name)
    if spec.kind == "count":
        c = F.count(spec.column) if spec.column else F.count(F.lit(1))
        return c.alias("_p_" + spec.name)
    raise ValueError(f"unknown running aggregate {spec.kind!r}")


def _prefix(spec: Running, w: Window) -> Column:
    p = F.col("_p_" + spec.name)
    if spec.kind == "max":
        return F.max(p).over(w).alias("_x_" + spec.name)
    return F.sum(p).over(w).alias("_x_" + spec.name)


def _local(spec: Running, w: Window) -> Column:
    if spec.kind == "sum":
        return F.sum(spec.column).over(w)
    if spec.kind == "max":
        return F.max(spec.column).over(w)
    c = F.count(spec.column) if spec.column else F.count(F.lit(1))
    return c.over(w)


def _combine(spec: Running, prefix: Column, local: Column) -> Column:
    if spec.kind == "max":
        return F.greatest(prefix, local)
    if spec.kind == "count":
        return F.coalesce(prefix, F.lit(0)) + F.coalesce(local, F.lit(0))
    return F.when(prefix.isNull() & local.isNull(), F.lit(None)).otherwise(
        F.coalesce(prefix, F.lit(0)) + F.coalesce(local, F.lit(0)))


def running_aggregates(
    df: DataFrame,
    keys: list[str],
    order_cols: list[str],
    specs: list[Running],
    chunk_cols: list[str] | None = None,
    dedupe_on: list[str] | None = None,
    num_chunks: int | None = None,
) -> DataFrame:
    """Add one column per ``Running`` spec, evaluated per record in ``order_cols`` order.

    ``keys`` must be non-null.  ``chunk_cols`` are columns that are constant
    over contiguous stretches of the order and sort like it; when omitted, a
    ``_chunk`` column is derived from the first order column by quantiles.
    ``dedupe_on`` drops exact copies sharing those columns before aggregating.
    """
    spark = df.sparkSession
    parts = shuffle_partitions(spark)
    if chunk_cols is None:
        df = with_chunks(df, F.col(order_cols[0]).cast("long"), num_chunks)
        chunk_cols = [CHUNK]
    group = list(keys) + list(chunk_cols)
    staged = df.repartition(parts, *[F.col(c) for c in group])
    if dedupe_on:
        staged = staged.dropDuplicates(list(dict.fromkeys(group + list(dedupe_on))))

    # Partials per (key, range) are combined map-side before their (small) shuffle.  They
    # can be taken from the unshuffled input unless copies must be dropped first; a
    # maximum does not change when a record is counted twice.
    needs_dedupe = bool(dedupe_on) and any(s.kind != "max" for s in specs)
    partial = (staged if needs_dedupe else df).groupBy(*group).agg(*[_partial(s) for s in specs])
    over_chunks = Window.orderBy(*chunk_cols).rowsBetween(Window.unboundedPreceding, -1)
    if keys:
        over_chunks = Window.partitionBy(*keys).orderBy(*chunk_cols).rowsBetween(
            Window.unboundedPreceding, -1)
    prefix = partial.select(*group, *[_prefix(s, over_chunks) for s in specs])
    if keys:
        prefix = prefix.repartition(parts, *[F.col(c) for c in group])
        joined = staged.join(prefix, on=group, how="inner")
    else:
        # One row per chunk: the size is bounded by the chunk count.
        joined = staged.join(F.broadcast(prefix), on=group, how="inner")

    base = Window.partitionBy(*group).orderBy(*order_cols)
    out = joined
    for s in specs:
        frame = base.rowsBetween(Window.unboundedPreceding, 0 if s.inclusive else -1)
        out = out.withColumn(s.name, _combine(s, F.col("_x_" + s.name), _local(s, frame)))
    drop = ["_x_" + s.name for s in specs]
    if chunk_cols == [CHUNK]:
        drop.append(CHUNK)
    return out.drop(*drop)


def running_row_number(df: DataFrame, keys: list[str], order_cols: list[str],
                       name: str = "row_no", num_chunks: int | None = None) -> DataFrame:
    """Number each key's records 1, 2, 3 ... in order (skew-safe ``row_number``)."""
    out = running_aggregates(df, keys, order_cols, [Running(name, "count")], num_chunks=num_chunks)
    return out.withColumn(name, F.col(name).cast("long"))
