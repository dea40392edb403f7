"""Byte-level BPE that encodes every different word of a corpus once.

Texts are cut into pre-tokens ("words"), each with a place in its text.  Texts are packed into blocks
of bounded size, and each block sends every different word in it to one global shuffle by word.
There equal words of all blocks meet, and the word is encoded once.  The ids go back to the blocks
that asked for them, where they are put in the places of their words.

A common word is sent once per block, not once per occurrence, so no partition is swamped.  What
moves between tasks is packed: compressed Arrow tables of texts, or of the words of one block that
share a bucket.

Decoding joins ids with the table of token bytes, which is as large as the vocabulary.

Letters and digits are told by the ``regex`` package.  Characters that came into Unicode after the
version ``tiktoken`` was built with may be cut in another place; they decode to the same text.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from rillet.llm.common import Kept, documents, tool
from rillet.llm.tokens import WORDS
from rillet.session import shuffle_partitions

# A block's texts, its different words and their ids are in one task at a time.
BLOCK_BYTES = 8 << 20
# Words a task remembers the ids of; beyond it starts afresh, and a word may be encoded again.
KEPT_WORDS = 200_000


def pack(table: pa.Table) -> bytes:
    """A table as one compressed value."""
    sink, options = pa.BufferOutputStream(), pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=3))
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def unpack(value: bytes) -> pa.Table:
    with pa.ipc.open_stream(value) as reader:
        return reader.read_all()


def read_ranks(ranks: str | None = None) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file, by default ``byte_bpe_multi_50k.tiktoken`` in ``TOKENIZER_DIR``."""
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}


def _encoder(ranks: tuple[tuple[bytes, int], ...]) -> tiktoken.Encoding:
    return tiktoken.Encoding("words", pat_str=WORDS.pattern, mergeable_ranks=dict(ranks), special_tokens={})


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack ids and texts into blocks, named by a digest of what they hold, so that a repeated task names them alike."""
    def block() -> pa.RecordBatch:
        texts = pack(pa.Table.from_batches(held))
        return pa.RecordBatch.from_pydict({"block": [hashlib.md5(texts).hexdigest()], "texts": pa.array([texts], pa.binary())})

    held, size = [], 0
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = int(ends[start - 1]) if start else 0
            stop = max(int(np.searchsorted(ends, before + BLOCK_BYTES - size, "right")), start + (not held))
            if stop > start:
                held.append(batch.slice(start, stop - start))
                size += int(ends[stop - 1]) - before
            if stop < batch.num_rows:
                yield block()
                held, size = [], 0
            start = stop
    if held:
        yield block()


class Words(dict):
    """The different words of a block, numbered as they come."""

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        return number

    def of(self, text: str) -> np.ndarray:
        """The numbers of a text's words, in their places."""
        return np.fromiter(map(self.__getitem__, WORDS.findall(text)), np.int32)


def dealt(words: Iterable[str], buckets: int) -> dict[int, list[str]]:
    """Different words by bucket, always in the same order."""
    out: dict[int, list[str]] = {}
    for word in sorted(words):
        out.setdefault(crc32(word.encode()) % buckets, []).append(word)
    return out


def _ask(buckets: int) -> Callable:
    """Send each block's different words to their buckets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, texts in zip(batch["block"].to_pylist(), batch["texts"]):
                known: set[str] = set()
                for text in unpack(texts.as_py())["text"].to_pylist():
                    known.update(WORDS.findall(text))
                for bucket, words in dealt(known, buckets).items():
                    yield pa.RecordBatch.from_pydict({"block": [block], "bucket": pa.array([bucket], pa.int32()),
                                                      "words": pa.array([pack(pa.table({"word": words}))], pa.binary())})
    return run


def _assemble(buckets: int) -> Callable:
    """Put the ids of a block's words in their places."""
    def run(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        ids = dict(zip(answers["bucket"].to_pylist(), answers["ids"]))
        out = []
        for packed in blocks["texts"]:      # more than one only if whole blocks are equal
            texts, known = unpack(packed.as_py()), Words()
            places = [known.of(t) for t in texts["text"].to_pylist()]
            ends = np.cumsum([0, *map(len, places)])
            found = [pa.array([], pa.list_(pa.int32()))]
            order = np.empty(len(known), np.int64)
            at = 0
            for bucket, words in dealt(known, buckets).items():
                order[[known[w] for w in words]] = np.arange(at, at + len(words))
                at += len(words)
                found.append(unpack(ids[bucket].as_py())["ids"].combine_chunks())
            tokens = pa.concat_arrays(found).take(pa.array(order[np.concatenate(places)]))
            starts = tokens.offsets.to_numpy()[ends]
            out.append(pa.table({"id": texts["id"], "ids": pa.ListArray.from_arrays(pa.array(starts, pa.int32()), tokens.values)}))
        return pa.concat_tables(out)
    return run


def encode_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranks: str | None = None) -> DataFrame:
    """``id_col`` and ``ids``: the token ids of each text, as ``tiktoken`` gives them without special tokens.

    One row per input row, whatever its id: repeated rows and null ids stay.  A null or empty text has
    no ids.  Other columns are not read.  ``ranks`` is the path of a rank file.
    """
    spark = docs.sparkSession
    table = spark.sparkContext.broadcast(tuple(read_ranks(ranks).items()))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # Both uses of the blocks read this one shuffle.
    blocks = rows.mapInArrow(_blocks, "block string, texts binary").repartition("block")
    buckets = shuffle_partitions(spark)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tool(_encoder, table.value)
        ids = Kept(lambda word: np.array(encoder.encode_ordinary(word), "<i4").tobytes(), KEPT_WORDS)
        for batch in batches:
            for row in range(batch.num_rows):
                found = [ids[word] for word in unpack(batch["words"][row].as_py())["word"].to_pylist()]
                ends = pa.array(np.cumsum([0, *map(len, found)]) // 4, pa.int32())
                answer = pa.table({"ids": pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(found), "<i4")))})
                part = batch.slice(row, 1)
                yield pa.RecordBatch.from_arrays([part["block"], part["bucket"], pa.array([pack(answer)], pa.binary())],
                                                 ["block", "bucket", "ids"])

    asked = blocks.mapInArrow(_ask(buckets), "block string, bucket int, words binary").repartition("bucket")
    answers = asked.mapInArrow(encode, "block string, bucket int, ids binary")
    schema = StructType([StructField("id", rows.schema["id"].dataType), StructField("ids", ArrayType(IntegerType()))])
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _assemble(buckets), schema).withColumnRenamed("id", id_col)


def decode_ids(df: DataFrame, ids_col: str = "ids", bytes_col: str = "decoded", ranks: str | None = None) -> DataFrame:
    """Add the bytes that each list of ids stands for; a null list gives null."""
    tokens = {rank: token for token, rank in read_ranks(ranks).items()}
    table = df.sparkSession.sparkContext.broadcast([tokens.get(i) for i in range(max(tokens) + 1)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_bytes = pa.array(table.value, pa.binary())
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                ids = batch[ids_col]
                ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()])
                found = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), token_bytes.take(ids.flatten()), mask=ids.is_null())
                yield pa.RecordBatch.from_arrays([*batch.columns, pc.binary_join(found, b"")], [*batch.schema.names, bytes_col])

    return df.mapInArrow(run, StructType([*df.schema.fields, StructField(bytes_col, BinaryType())]))


def document_word_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text of every document."""
    encoded = encode_words(documents(spark, base_dir))
    return decode_ids(encoded).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
