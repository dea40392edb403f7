"""Token counts of unigram tokenizers, without building the tokens.

A unigram tokenizer cuts a word into the pieces with the best total score.  For the count
alone, each position in the word keeps the best score of any cut that ends there and the
number of pieces in that cut.  An Aho-Corasick automaton lists the pieces that end at each
position, the one that starts first coming first; a later piece replaces an earlier one
only with a strictly better score, as in the ``tokenizers`` library.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.common import Kept, documents, tool

SPACE = "▁"
# An unknown character scores this much below the lowest piece.
UNKNOWN_PENALTY = 10.0
KEPT_WORDS = 250_000


def read_pieces(model: str | None = None) -> tuple[tuple[str, float], ...]:
    """Pieces and scores of a sentencepiece file, by default ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``.

    The file's scores are used as unigram scores, whatever kind of model it was made for.
    """
    from sentencepiece import SentencePieceProcessor

    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    loaded = SentencePieceProcessor(model_file=path)
    return tuple((loaded.id_to_piece(i), loaded.get_score(i)) for i in range(loaded.get_piece_size()))


class PieceCounter:
    """Counts pieces in texts whose words are joined by spaces.

    As with a ``Metaspace`` pre-tokenizer, a word takes the space before it, and the first
    one is given a space.  A character that no piece covers counts as its UTF-8 bytes if
    the vocabulary has all byte pieces, otherwise a run of them counts as one.
    """

    def __init__(self, pieces: tuple[tuple[str, float], ...]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            if piece:
                self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        known = {piece for piece, _ in pieces}
        self.bytes = all(f"<0x{b:02X}>" in known for b in range(256))
        self.words = Kept(self.word, KEPT_WORDS)

    def word(self, text: str) -> int:
        """Number of pieces in one word, given without the space before it."""
        text = SPACE + text
        ending: list[list[tuple[int, float]]] = [[] for _ in range(len(text) + 1)]
        covered = [False] * len(text)
        for end, (length, score) in self.automaton.iter(text):
            ending[end + 1].append((length, score))
            covered[end] |= length == 1
        best, count, after_unknown = [0.0], [0], [False]
        for end in range(1, len(text) + 1):
            top, pieces, unknown = None, 0, False
            for length, score in ending[end]:       # the longest, which starts first, comes first
                total = best[end - length] + score
                if top is None or total > top:
                    top, pieces = total, count[end - length] + 1
            if not covered[end - 1]:
                total = best[-1] + self.unknown
                if top is None or total > top:
                    top, unknown = total, True
                    pieces = count[-1] + (len(text[end - 1].encode()) if self.bytes else not after_unknown[-1])
            best.append(top)
            count.append(pieces)
            after_unknown.append(unknown)
        return count[-1]

    def count(self, text: str) -> int:
        if not text:
            return 0
        text = text.replace(SPACE, " ")
        return sum(map(self.words.__getitem__, text[text[0] == " ":].split(" ")))


def count_pieces(docs: DataFrame, pieces: tuple[tuple[str, float], ...], id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Number of unigram pieces in each whole text.

    Returns ``doc_id`` and ``n_tokens``, one row per input row, whatever the ids.  A null or
    empty text has none.  Other columns are not read.
    """
    sent = docs.sparkSession.sparkContext.broadcast(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = tool(PieceCounter, sent.value).count
        for batch in batches:
            counts = [count(t) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
                       ).mapInArrow(run, "doc_id long, n_tokens long")


def document_piece_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unigram piece counts of every document."""
    return count_pieces(documents(spark, base_dir), read_pieces())
