"""Output shards of equal bytes, tokens and rows, by vector bin packing.

Documents with equal texts form a group with a load of three numbers: bytes, tokens and
rows.  A group goes to the shard where the dot product of its load and the shard's
remaining capacity is highest.  There are too many groups to place one by one, so light
groups are first gathered into bundles by hash, and groups too heavy for one shard's share
are cut into slices.  The number of bundles and slices depends on the number of shards
alone; only their loads go to Spark's driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.common import documents, stored
from rillet.llm.ranks import numbered

# Bundles per shard, and the part of a shard that no slice of a group should pass.
BUNDLES, PARTS = 512, 128
LOADS = ["size", "tokens", "rows"]


def place(loads: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each load (a row of shares that sum to 1 over all rows), the largest first."""
    left = np.full((shards, loads.shape[1]), 1 / shards)
    chosen = np.zeros(len(loads), np.int64)
    for i in np.argsort(-loads.max(axis=1), kind="stable"):
        chosen[i] = np.argmax(left @ loads[i])
        left[chosen[i]] -= loads[i]
    return chosen


def balanced_shards(docs: DataFrame, shards: int = 24, id_col: str = "doc_id", text_col: str = "text",
                    row_bytes: int = 8) -> DataFrame:
    """Put each document into one of ``shards`` shards of nearly equal bytes.

    Returns one row per input row: ``doc_id``, ``size`` (UTF-8 bytes of the text plus
    ``row_bytes``), ``text_crc32``, ``shard`` (from 0) and ``slot`` (its place there, from 0
    without gaps).  Documents with equal texts share a shard unless they are more than 1/128
    of its share.  A null text has no bytes.  Tokens are counted as words.  Repeated and
    null ids are rows like any other.  Other columns are not read.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(docs.select(
        F.col(id_col).cast("long").alias("doc_id"), (F.octet_length(text) + F.lit(row_bytes)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("_text"),
        F.regexp_count(text, F.lit(r"\S+")).cast("long").alias("tokens"), F.lit(1).cast("long").alias("rows")), "shards")
    sums = [F.sum(c).alias(c) for c in LOADS]
    total = rows.agg(*sums).first()
    if not total["rows"]:
        return rows.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    share = F.greatest(*[F.col(c) / F.lit(max(total[c], 1) / (shards * PARTS)) for c in LOADS])
    # The shares of all groups sum to at most 3 * shards * PARTS, so no more groups than that are heavy.
    heavy = rows.groupBy("_text").agg(*sums).where((share > 1) & (F.col("rows") > 1)).select(
        "_text", F.ceil(share).alias("_slices"))
    rows = rows.join(F.broadcast(heavy), "_text", "left").withColumn("_bundle", F.when(
        F.col("_slices").isNull(), F.pmod("_text", F.lit(shards * BUNDLES))
    ).otherwise(F.xxhash64("_text", F.pmod(F.xxhash64("doc_id"), "_slices")))).drop("_slices")
    bundles = rows.groupBy("_bundle").agg(*sums).orderBy("_bundle").collect()
    loads = np.array([[b[c] / max(total[c], 1) for c in LOADS] for b in bundles])
    chosen = place(loads, shards)
    shard_of = spark.createDataFrame([(b["_bundle"], int(s)) for b, s in zip(bundles, chosen)], "_bundle long, shard int")
    placed = stored(rows.join(F.broadcast(shard_of), "_bundle").select("doc_id", "size", "text_crc32", "shard"), "shards")
    return numbered(placed, "shard", ["doc_id", "text_crc32"], total["rows"], "slot").select(
        "doc_id", "size", "text_crc32", "shard", "slot")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes.

    ``law`` names what is kept equal; ``grown_shard`` is for placement by key and stays null.
    """
    return balanced_shards(documents(spark, base_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
