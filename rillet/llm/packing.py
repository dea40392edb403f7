"""Packing documents into training sequences of a fixed number of tokens, by best fit.

Best fit gives each piece of text, the longest first, the smallest gap that holds it.
Pieces of one length are alike, and so are gaps of one size.  So the packing runs in
rounds over *ranges* of equal sizes: a round takes all pieces of the next length, sweeps
the gaps from the smallest that fits upwards, gives the k-th piece the k-th place, and
updates the gaps for the next round.  There are never more rounds than token counts up to
the capacity, and all they need is the number of pieces of each length.

The pieces are tokenized, counted, numbered within their length, and given their place by
that number, all in Spark.
"""

from __future__ import annotations

import json
import zlib
from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.common import documents, stored
from rillet.llm.ranks import numbered
from rillet.llm.tokens import byte_characters, map_texts

CAPACITY = 2048
END_OF_DOCUMENT = 0
# Word boundaries of the byte-level tokenizers, in the form that the encoding library reads.
WORD_PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


class TokenEncoder:
    """Encodes with the vocabulary and merges of a ``tokenizers`` JSON file.

    The ``tiktoken`` library does the work, in about a third of the time.  It numbers tokens
    in the order of their merges; ``ids`` holds their ids in the vocabulary.
    """

    def __init__(self, spec: str):
        loaded = json.loads(spec)
        vocabulary, added = loaded["model"]["vocab"], loaded.get("added_tokens", [])
        letters = byte_characters()
        byte_of = {c: b for b, c in enumerate(letters)}
        names = letters + ["".join(m if isinstance(m, list) else m.split(" ")) for m in loaded["model"]["merges"]]
        self.ids = np.array([vocabulary[n] for n in names] + [t["id"] for t in added], "<u4")
        self.library = tiktoken.Encoding(
            "vocabulary", pat_str=WORD_PATTERN,
            mergeable_ranks={bytes(byte_of[c] for c in n): rank for rank, n in enumerate(names)},
            special_tokens={t["content"]: rank for rank, t in enumerate(added, len(names))})

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        return self.ids[np.array(self.library.encode(text, allowed_special="all"), np.int64)].tobytes()


class Places(NamedTuple):
    """Pieces of ``length`` numbered from ``first`` on go ``each`` to a sequence, from ``sequence`` on, at ``at``."""

    length: int
    first: int
    sequence: int
    each: int
    at: int


def best_fit(counts: dict[int, int], capacity: int) -> list[Places]:
    """Places for ``counts[length]`` pieces of each length, longest first, each in the smallest gap that fits."""
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)    # size: (first sequence, how many)
    places, sequences = [], 0
    for length in sorted(counts, reverse=True):
        done, wanted = 0, counts[length]
        for gap in [*sorted(g for g in gaps if g >= length and gaps[g]), None]:
            if gap is None:     # no gap is left: open new sequences
                gap = capacity
                ranges = [(sequences, -(-(wanted - done) // (capacity // length)))]
                sequences += ranges[0][1]
            else:
                ranges = gaps.pop(gap)
            each = gap // length
            for sequence, many in ranges:
                taken = min(wanted - done, many * each)
                if taken:
                    places.append(Places(length, done, sequence, each, capacity - gap))
                done += taken
                full, rest = divmod(taken, each)
                for size, start, number in ((gap - each * length, sequence, full),
                                            (gap - rest * length, sequence + full, min(rest, 1)),
                                            (gap, sequence + full + min(rest, 1), many - full - min(rest, 1))):
                    if size and number:
                        gaps[size].append((start, number))
            if done == wanted:
                break
    return places


def token_pieces(docs: DataFrame, vocabulary: str | None, id_col: str, text_col: str, capacity: int) -> DataFrame:
    """Each document's tokens and an end token, cut into pieces of ``capacity`` where there are more; the first
    piece takes what does not fill one."""
    def rows(kit: TokenEncoder, part: dict[str, list], texts: list[str]) -> dict[str, list]:
        out: list[tuple] = []
        for key, text in zip(part["doc_id"], texts):
            ids = kit.encode(text) + END_OF_DOCUMENT.to_bytes(4, "little")
            size = len(ids) // 4
            start, end = 0, size % capacity or capacity
            for piece in range(-(-size // capacity)):
                out.append((key, piece, start, end - start, zlib.crc32(ids[4 * start:4 * end])))
                start, end = end, end + capacity
        names = ("doc_id", "piece", "start", "length", "ids_crc32")
        return {n: pa.array(v, pa.int32() if n == "piece" else pa.int64()) for n, v in zip(names, zip(*out))}

    return map_texts(docs, [F.col(id_col).cast("long").alias("doc_id")], F.col(text_col), vocabulary, rows,
                     "doc_id long, piece int, start long, length long, ids_crc32 long", TokenEncoder)


def pack_documents(docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = CAPACITY) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (tokens of the
    document before it), ``length``, ``ids_crc32`` (of its little-endian 32-bit ids),
    ``sequence_id`` and ``offset``, its place there.  Places in a sequence follow each other
    without gaps from 0.  A null or empty text is one end token.  Each row is a document of
    its own, whatever its id, repeated or null.  Other columns are not read.
    """
    spark = docs.sparkSession
    pieces = stored(token_pieces(docs, vocabulary, id_col, text_col, capacity), "packing")
    # At most one row per token count up to the capacity.
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    places = spark.createDataFrame(
        best_fit(counts, capacity), "length long, first long, sequence long, each long, at long")
    places = places.groupBy("length").agg(F.sort_array(F.collect_list(F.struct("first", "sequence", "each", "at"))).alias("places"))
    order = ["doc_id", "piece", "ids_crc32"]
    ranked = numbered(pieces, "length", order, sum(counts.values()), "_rank")
    placed = ranked.join(F.broadcast(places), "length").withColumn(
        "_place", F.expr("element_at(filter(places, p -> p.first <= _rank), -1)"))
    return placed.select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        F.expr("_place.sequence + (_rank - _place.first) div _place.each").alias("sequence_id"),
        F.expr("_place.at + (_rank - _place.first) % _place.each * length").alias("offset"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens."""
    return pack_documents(documents(spark, base_dir))
