"""Byte-pair encoding and decoding of whole texts, exactly as the ``tokenizers`` library does.

Encoding does not replay merges.  An Aho-Corasick automaton finds the longest vocabulary
token at each position of a word; the encoder takes it and keeps it only if it is *compatible* with the token before it, that is, if byte-pair
merging would leave that pair as it is.  When no token fits, it steps back to the
token before and tries a shorter one.  A position given up once is never tried
again, so the work is linear in the length of the word.

Words repeat, so their ids are kept in a bounded cache.  Decoding gathers the
tokens' bytes from one array through a table of offsets.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from typing import Any

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.common import Kept, tool
from rillet.tables import table_path

# Word boundaries of the byte-level tokenizers. The alternatives exclude each other by their
# first character, except the last two, so the most frequent one stands first.
WORDS = regex.compile(r" ?\p{L}+|'s|'t|'re|'ve|'m|'ll|'d| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A space before a character that is not white space always starts a word; any other does not.
SPACE_INSIDE = re.compile(r" (?!\S)")
SPACE_BEFORE_WORD = re.compile(r" (?=\S)")
# Words and token pairs kept per Python worker (about 80 MB together).
KEPT_WORDS, KEPT_PAIRS = 250_000, 200_000
NO_LIMIT = 1 << 62


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the code
    points from 256 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class BytePairCodec:
    """Encodes and decodes with the vocabulary and merges of a ``tokenizers`` JSON file.

    Inside, a token is known by its *rank*: 0 to 255 for single bytes, then one rank per
    merge in the order of the merges.
    """

    def __init__(self, spec: str):
        loaded = json.loads(spec)
        vocabulary, merges = loaded["model"]["vocab"], loaded["model"]["merges"]
        letters = byte_characters()
        byte_of = {c: b for b, c in enumerate(letters)}
        rank = {c: b for b, c in enumerate(letters)}
        self.left: list[int] = [-1] * 256
        self.right: list[int] = [-1] * 256
        self.joined: dict[tuple[int, int], int] = {}
        names = list(letters)
        for merge in merges:
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            rank[a + b] = self.joined[rank[a], rank[b]] = len(names)
            self.left.append(rank[a])
            self.right.append(rank[b])
            names.append(a + b)
        self.length = [len(n) for n in names]
        self.packed = [int(vocabulary[n]).to_bytes(4, "little") for n in names]

        # The automaton reads bytes as Latin-1 characters.
        latin = ["".join(chr(byte_of[c]) for c in n) for n in names]
        self.rank_of = {text: r for r, text in enumerate(latin)}
        # The next shorter token with which each token starts.
        self.shorter = [next((self.rank_of[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in self.rank_of), -1) for t in latin]
        self.automaton = ahocorasick.Automaton()
        for r, text in enumerate(latin):
            self.automaton.add_word(text, r)
        self.automaton.make_automaton()

        special = {t["content"]: int(t["id"]) for t in loaded.get("added_tokens", [])}
        self.special = {t: i.to_bytes(4, "little") for t, i in special.items()}
        self.special_split = re.compile(
            "(" + "|".join(re.escape(t) for t in sorted(special, key=len, reverse=True)) + ")") if special else None

        size = max([*vocabulary.values(), *special.values()]) + 1
        content = [b""] * size
        for text, name in zip(latin, names):
            content[vocabulary[name]] = text.encode("latin-1")
        for text, i in special.items():
            content[i] = text.encode()
        self.offsets = np.concatenate([[0], np.cumsum([len(c) for c in content])])
        self.content = np.frombuffer(b"".join(content), np.uint8)
        self.pairs = Kept(lambda pair: self.compatible(*pair), KEPT_PAIRS)
        self.after_space = Kept(lambda text: self.stretch(" " + text), KEPT_WORDS)

    def compatible(self, a: int, b: int) -> bool:
        """Whether merging the bytes of ``a`` followed by ``b`` gives just these two tokens.

        Undoes the merges next to the boundary from the last to the first.  Had a merge
        across the boundary ranked before the merge undone last, it would have come first.
        """
        limit = NO_LIMIT
        while True:
            if self.joined.get((a, b), NO_LIMIT) < limit:
                return False
            if max(a, b) < 256:
                return True
            if a > b:
                limit, a = a, self.right[a]
            else:   # merges of equal rank run from left to right, so across the boundary first
                limit, b = b + 1, self.left[b]

    def word(self, text: str) -> bytes:
        """Ids of one word, given as Latin-1 characters for its bytes."""
        whole = self.rank_of.get(text)
        if whole is not None:
            return self.packed[whole]
        size, length, shorter, pairs = len(text), self.length, self.shorter, self.pairs
        given_up: set[int] = set()
        taken: list[int] = []
        at, token = 0, self._longest(text, 0)
        while True:
            while token >= 0 and (at + length[token] in given_up or (taken and not pairs[taken[-1], token])):
                token = shorter[token]
            if token >= 0:
                taken.append(token)
                at += length[token]
                if at == size:
                    return b"".join([self.packed[t] for t in taken])
                token = self._longest(text, at)
            else:
                given_up.add(at)
                token = taken.pop()
                at -= length[token]

    def _longest(self, text: str, at: int) -> int:
        """The longest token that starts at a position; every byte is a token."""
        return next(self.automaton.iter_long(text, at))[1]

    def stretch(self, text: str) -> bytes:
        """Ids of a stretch of text that holds no special token."""
        if text[:1] == " " and text[1:].isalpha():
            return self.word(text.encode().decode("latin-1"))
        return b"".join([self.after_space[w[1:]] if w[0] == " " and w[1:].isalpha()
                         else self.word(w.encode().decode("latin-1")) for w in WORDS.findall(text)])

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        if self.special_split and any(t in text for t in self.special):
            return b"".join([self.special.get(part) or self._plain(part)
                             for part in self.special_split.split(text) if part])
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        parts = SPACE_BEFORE_WORD.split(text) if SPACE_INSIDE.search(text) else text.split(" ")
        first = self.stretch(parts[0])
        return first + b"".join(map(self.after_space.__getitem__, parts[1:])) if len(parts) > 1 else first

    def decode(self, ids: np.ndarray) -> bytes:
        """UTF-8 bytes of the text; bytes that form no character become U+FFFD."""
        start = self.offsets[ids]
        length = self.offsets[ids.astype(np.int64) + 1] - start
        before = np.cumsum(length) - length
        raw = self.content[np.repeat(start - before, length) + np.arange(length.sum())].tobytes()
        try:
            raw.decode()
            return raw
        except UnicodeDecodeError:
            return raw.decode(errors="replace").encode()


def read_vocabulary(vocabulary: str | None = None) -> str:
    """The JSON text of a vocabulary file, by default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


def map_texts(docs: DataFrame, keep: list[Column], text: Column, vocabulary: str | None,
              rows: Callable[[Any, dict[str, list], list[str]], dict[str, list]], schema: str,
              encoder: Callable[[str], Any] = BytePairCodec) -> DataFrame:
    """Run ``rows`` over batches of ``keep`` columns and texts, with the vocabulary sent to each executor.

    ``rows`` is given the ``encoder`` of the vocabulary.  A null text is read as an empty one.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kit = tool(encoder, spec.value)
        for batch in batches:
            # Small slices keep the ids of long texts from piling up.
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512).to_pydict()
                yield pa.RecordBatch.from_pydict(rows(kit, part, part.pop("_text")))

    return docs.select(*keep, F.coalesce(text, F.lit("")).alias("_text")).mapInArrow(run, schema)


def token_digests(docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Encode each text, decode the ids again, and return the token count and SHA-256 of both.

    One row per input row, whatever the ids: repeated rows and null ids stay.  A null or
    empty text has no tokens.  ``ids_sha256`` is over little-endian unsigned 32-bit ids,
    ``decoded_sha256`` over the decoded text in UTF-8.  Other columns are not read.
    """
    def rows(kit: BytePairCodec, part: dict[str, list], texts: list[str]) -> dict[str, list]:
        ids = [kit.encode(t) for t in texts]
        return {
            "doc_id": pa.array(part["doc_id"], pa.int64()),
            "n_tokens": pa.array([len(i) // 4 for i in ids], pa.int64()),
            "ids_sha256": [hashlib.sha256(i).hexdigest() for i in ids],
            "decoded_sha256": [hashlib.sha256(kit.decode(np.frombuffer(i, "<u4"))).hexdigest() for i in ids],
        }

    return map_texts(docs, [F.col(id_col).cast("long").alias("doc_id")], F.col(text_col), vocabulary, rows,
                     "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and round-trip digests of every document."""
    return token_digests(spark.read.parquet(table_path(base_dir, "documents")))
