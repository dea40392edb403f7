"""Near-copies of documents by circulant MinHash, confirmed on whole sets of word shingles.

MinHash needs one permutation per signature coordinate.  Circulant MinHash needs two in
all: the first scatters the shingles over ``POSITIONS`` places, the second ranks the
places, and coordinate ``k`` is the lowest rank among the places shifted by ``k``.  All
coordinates of a shingle are then one contiguous slice of the second permutation.

1. Each text gives its number of shingles, a key of its whole set, and a hash of each
   band of its signature.  Texts with equal sets are one from here on.
2. Texts that share a band are linked to the smallest of them, never pair by pair.  The
   components of these links are *neighbourhoods*; no two texts of different
   neighbourhoods are alike.
3. Inside a neighbourhood, links are confirmed on the full sets.  One with more shingles
   than a task should hold is cut into blocks, and each pair of blocks is a task.
4. The components of the confirmed links are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.common import TEXTS, Shingles, documents, mix, stored, tool
from rillet.llm.components import connected_components

POSITIONS = 1 << 20
# 32 bands of 6: a pair of similarity 0.85 shares none with probability 3e-7, one of 0.8 with 6e-5.
BANDS, BAND_ROWS = 32, 6
# Shingles in one task that confirms links (a few hundred MB with the texts).
TASK_SHINGLES = 2_000_000


class CirculantMinHash:
    """Band hashes of the signature of a shingle set."""

    def __init__(self, bands: int = BANDS, rows: int = BAND_ROWS, seed: int = 1):
        rng = np.random.default_rng(seed)
        ranks = rng.permutation(POSITIONS).astype(np.uint32)
        self.bands, self.rows = bands, rows
        self.slices = sliding_window_view(np.concatenate([ranks, ranks[:bands * rows]]), bands * rows)
        self.scatter = np.uint64(rng.integers(1 << 62) * 2 + 1)
        self.weights = rng.integers(1 << 62, size=rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        places = (mix(shingles * self.scatter) >> np.uint64(44)).astype(np.int64)
        lowest = self.slices[places[:1024]].min(axis=0)
        for at in range(1024, len(places), 1024):
            np.minimum(lowest, self.slices[places[at:at + 1024]].min(axis=0), out=lowest)
        return lowest

    def band_hashes(self, shingles: np.ndarray) -> np.ndarray:
        rows = self.signature(shingles).reshape(self.bands, self.rows).astype(np.uint64) + np.uint64(1)
        return mix((rows * self.weights).sum(axis=1) + np.arange(self.bands, dtype=np.uint64)).view(np.int64)


def hashers() -> tuple[Shingles, CirculantMinHash]:
    return Shingles(), CirculantMinHash()


def text_sets(texts: DataFrame) -> DataFrame:
    """Size, key and band hashes of each text's shingle set (``doc_id``, ``text_key``, ``text``).

    The key and the bands are null where there is no word.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, minhash = tool(hashers)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                part = batch.slice(at, TEXTS)
                sets = [shingles.of(t) for t in part["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"], part["text_key"],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                    pa.array([minhash.band_hashes(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
                ], ["doc_id", "text_key", "n_shingles", "set_key", "bands"])

    return texts.mapInArrow(run, "doc_id long, text_key long, n_shingles long, set_key binary, bands array<long>")


def linked(sets: list[np.ndarray], part: int, whole: int) -> list[int]:
    """For each set, the number of the first set of its group; sets are linked when
    ``whole * |intersection| >= part * |union|``.

    Walks from set to linked set and compares each only with those not reached yet.  A set
    of which too many shingles occur nowhere else here is linked with nothing, without
    being compared.
    """
    sizes = np.array([len(s) for s in sets])
    group = np.arange(len(sets))
    _, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    starts = np.cumsum(sizes) - sizes
    shared = np.add.reduceat((counts[codes] > 1).astype(np.int64), starts)
    left = np.flatnonzero(whole * shared >= part * sizes)
    inside = np.zeros(len(counts), bool)
    while len(left):
        first, left = left[0], left[1:]
        reached = [first]
        while reached and len(left):
            one = reached.pop()
            own = codes[starts[one]:starts[one] + sizes[one]]
            near = left[(whole * sizes[left] >= part * sizes[one]) & (whole * sizes[one] >= part * sizes[left])]
            if not len(near):
                continue
            inside[own] = True
            ends = np.cumsum(sizes[near])
            at = np.repeat(starts[near] - ends + sizes[near], sizes[near]) + np.arange(ends[-1])
            common = np.add.reduceat(inside[codes[at]].astype(np.int64), ends - sizes[near])
            inside[own] = False
            found = near[whole * common >= part * (sizes[near] + sizes[one] - common)]
            group[found] = first
            reached.extend(found)
            left = np.setdiff1d(left, found, assume_unique=True)
    return group.tolist()


def confirmed_links(members: DataFrame, part: int, whole: int) -> DataFrame:
    """Links ``a``, ``b`` confirmed on full sets, within each ``neighbourhood`` and ``block`` pair."""
    def run(table: pa.Table) -> pa.Table:
        shingles = tool(hashers)[0]
        ids = table["doc_id"].to_pylist()
        group = linked([shingles.of(t) for t in table["text"].to_pylist()], part, whole)
        pairs = [(ids[i], ids[g]) for i, g in enumerate(group) if i != g]
        return pa.table({"a": pa.array([a for a, _ in pairs], pa.int64()), "b": pa.array([b for _, b in pairs], pa.int64())})

    return members.groupBy("neighbourhood", "block").applyInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    part: int = 80, whole: int = 100) -> DataFrame:
    """Groups of texts linked by ``whole * |intersection| >= part * |union|`` of their shingle sets.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    id reachable over links, itself included) and ``kept`` (whether it is that id).  Texts
    that are null, empty or without words are linked with nothing.  Rows without an id are
    linked with nothing and kept.  If an id is repeated, each of its rows is judged by its
    own text.  Other columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.withColumn("text_key", F.xxhash64("text"))
    sets = stored(text_sets(texts), "near_duplicates")

    one = sets.where("set_key is not null and doc_id is not null").groupBy("set_key").agg(
        F.min(F.struct("doc_id", "text_key")).alias("first"), F.first("n_shingles").alias("n_shingles"),
        F.first("bands").alias("bands"))
    one = stored(one.select("set_key", "first.*", "n_shingles", "bands"), "near_duplicates")
    banded = one.select("doc_id", F.explode("bands").alias("band"))
    lowest = banded.groupBy("band").agg(F.min("doc_id").alias("low"), F.count("doc_id").alias("n")).where("n > 1")
    nearby = connected_components(
        banded.join(lowest, "band").select(F.col("doc_id").alias("a"), F.col("low").alias("b")))

    members = nearby.withColumnRenamed("node", "doc_id").join(one.select("doc_id", "text_key", "n_shingles"), "doc_id")
    blocks = members.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / F.lit(TASK_SHINGLES)).cast("int").alias("blocks"))
    members = members.join(blocks, "component").select(
        "doc_id", "text_key", F.col("component").alias("neighbourhood"), "blocks",
        F.expr("cast(pmod(xxhash64(doc_id), blocks) as int)").alias("own"))
    # A text goes to every pair of blocks that holds its own.
    members = members.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).select(
        "doc_id", "text_key", "neighbourhood",
        F.struct(F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).alias("block"))
    links = confirmed_links(texts.join(members, ["doc_id", "text_key"]), part, whole)
    groups = connected_components(links)

    named = one.select("set_key", "doc_id").join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "doc_id").alias("of_set"))
    return sets.join(named, "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("of_set", "doc_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-copies (similarity 0.85 or more) among all documents."""
    return near_duplicates(documents(spark, base_dir), part=85)
