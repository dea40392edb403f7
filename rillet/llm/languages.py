"""Language of a text, from a bidirectional gated recurrent network over its bytes.

The network reads each word once from either end and gives every byte a probability for
each language; a text's probabilities are the mean over all its bytes.  It starts afresh at
each word, so the sum for a word is worked out once and kept for the next time.

Training runs in numpy, by backpropagation through time, on words from a bounded sample of
labelled documents.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.common import TEXTS, documents, tool

UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
UNITS, WINDOW = 16, 16
# Stretches that go through the network together; their states fit the processor's cache.
BATCH = 512
# The sample for training: documents in all, and words of each, spread over the whole text.
SAMPLE_DOCS, SAMPLE_WORDS = 4_000, 64
# More labels than there are languages in the world point to a wrong column.
MAX_LANGUAGES = 10_000
KEPT_WORDS, KEPT_CHARS = 250_000, 10_000_000
# Characters of text that are cut into words at a time.
TEXT_CHARS = 1_000_000


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass(frozen=True)
class Windows:
    """Stretches of bytes, padded: ``codes`` (direction, stretch, place), ``mask`` and the mirrored places."""

    codes: np.ndarray
    mask: np.ndarray
    mirror: np.ndarray

    @classmethod
    def of(cls, stretches: list[bytes]) -> Windows:
        sizes = np.array([len(s) for s in stretches])
        width = sizes.max()
        codes = np.frombuffer(b"".join(s.ljust(width, b"\0") for s in stretches), np.uint8).reshape(-1, width)
        places = np.arange(width)
        mask = places < sizes[:, None]
        mirror = np.where(mask, sizes[:, None] - 1 - places, places)
        return cls(np.stack([codes, np.take_along_axis(codes, mirror, 1)]), mask, mirror)


class ByteGru:
    """The network: gated recurrent units in both directions and one linear layer over both."""

    def __init__(self, languages: list[str], units: int = UNITS, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages, self.units = languages, units
        small = lambda *shape: (rng.normal(size=shape) / np.sqrt(units)).astype(np.float32)
        self.weights = {
            "bytes": small(2, 256, 3 * units),            # update gate, reset gate, candidate
            "gates": small(2, units, 2 * units), "candidate": small(2, units, units),
            "out": small(2, units, len(languages)), "bias": np.zeros(len(languages), np.float32),
        }

    def states(self, windows: Windows, steps: list | None = None) -> np.ndarray:
        """Hidden states by direction, stretch and place, the second direction mirrored back."""
        w, n = self.weights, self.units
        _, count, width = windows.codes.shape
        state = np.zeros((2, count, n), np.float32)
        out = np.empty((2, count, width, n), np.float32)
        for t in range(width):
            seen = np.stack([w["bytes"][d][windows.codes[d, :, t]] for d in (0, 1)])
            gates = _sigmoid(seen[..., :2 * n] + state @ w["gates"])
            update, reset = gates[..., :n] * windows.mask[:, t, None], gates[..., n:]
            new = np.tanh(seen[..., 2 * n:] + (reset * state) @ w["candidate"])
            if steps is not None:
                steps.append((state, gates, update, reset, new))
            state = state + update * (new - state)
            out[:, :, t] = state
        out[1] = np.take_along_axis(out[1], windows.mirror[..., None], 1)
        return out

    def probabilities(self, states: np.ndarray) -> np.ndarray:
        """Probability of each language at each place."""
        scores = states[0] @ self.weights["out"][0] + states[1] @ self.weights["out"][1] + self.weights["bias"]
        scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
        return scores / scores.sum(axis=-1, keepdims=True)

    def gradients(self, windows: Windows, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over all places, back through all steps."""
        w, n, steps = self.weights, self.units, []
        states = self.states(windows, steps)
        error = self.probabilities(states)
        error[np.arange(len(labels)), :, labels] -= 1
        error *= (windows.mask / windows.mask.sum())[..., None]
        grad = {k: np.zeros_like(v) for k, v in w.items()}
        grad["bias"] = error.sum(axis=(0, 1))
        grad["out"] = np.einsum("dbtn,btl->dnl", states, error, optimize=True)
        above = np.stack([error @ w["out"][0].T, error @ w["out"][1].T])
        above[1] = np.take_along_axis(above[1], windows.mirror[..., None], 1)
        later = np.zeros_like(steps[0][0])
        for t in reversed(range(len(steps))):
            state, gates, update, reset, new = steps[t]
            later = later + above[:, :, t]
            to_new = later * update * (1 - new * new)
            to_reset = to_new @ w["candidate"].transpose(0, 2, 1)
            to_gates = np.concatenate([later * (new - state) * windows.mask[:, t, None], to_reset * state], axis=-1) * gates * (1 - gates)
            grad["candidate"] += (reset * state).transpose(0, 2, 1) @ to_new
            grad["gates"] += state.transpose(0, 2, 1) @ to_gates
            for d in (0, 1):
                np.add.at(grad["bytes"][d], windows.codes[d, :, t], np.concatenate([to_gates[d], to_new[d]], axis=-1))
            later = later * (1 - update) + to_reset * reset + to_gates @ w["gates"].transpose(0, 2, 1)
        return grad

    def train(self, stretches: list[bytes], labels: np.ndarray, steps: int = 800, batch: int = 256,
              rate: float = 0.01, seed: int = 0) -> None:
        """Adam over random batches, with a rate that falls to zero."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            chosen = rng.integers(len(stretches), size=batch)
            grad = self.gradients(Windows.of([stretches[i] for i in chosen]), labels[chosen])
            for k, g in grad.items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                change = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
                self.weights[k] -= (rate * (1 - step / (steps + 1)) * change).astype(np.float32)


def words_of(text: str) -> list[str]:
    """Words in lower case, without the full stops and commas that end them in any language."""
    return text.lower().replace(".", " ").replace(",", " ").split()


def stretches_of(word: str) -> list[bytes]:
    """A word's bytes, cut where it is longer than the network's window."""
    data = word.encode()
    return [data[at:at + WINDOW] for at in range(0, len(data), WINDOW)]


class Identifier:
    """Language probabilities of texts; what the network says of each word is kept."""

    def __init__(self, network: ByteGru):
        self.network = network
        self._forget()

    def _forget(self) -> None:
        self.row: dict[str, int] = {}
        self.chars = 0
        self.sums = np.zeros((0, len(self.network.languages)))

    def _learn(self, words: list[str]) -> None:
        parts = [(i, s) for i, w in enumerate(words) for s in stretches_of(w)]
        parts.sort(key=lambda p: len(p[1]))       # equal lengths together: little padding
        sums = np.zeros((len(words), self.sums.shape[1]))
        for at in range(0, len(parts), BATCH):
            numbers, stretches = zip(*parts[at:at + BATCH])
            windows = Windows.of(list(stretches))
            found = self.network.probabilities(self.network.states(windows)) * windows.mask[..., None]
            np.add.at(sums, list(numbers), found.sum(axis=1))
        self.chars += sum(map(len, words))
        self.row.update(zip(words, range(len(self.row), len(self.row) + len(words))))
        self.sums = np.concatenate([self.sums, sums])

    def identify(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and its probability for each text; ``und`` and 0 without letters."""
        ends = np.cumsum([len(t or "") for t in texts])
        languages, scores, at = [], [], 0
        while at < len(texts):      # at least one text at a time
            end = max(at + 1, int(np.searchsorted(ends, ends[at] + TEXT_CHARS)))
            found = self._identify(texts[at:end])
            languages += found[0]
            scores += found[1]
            at = end
        return languages, scores

    def _identify(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        words = [words_of(t) if t and self.network.languages and LETTER.search(t) else [] for t in texts]
        if len(self.row) > KEPT_WORDS or self.chars > KEPT_CHARS:
            self._forget()
        new = set().union(*words).difference(self.row)
        if new:
            self._learn(sorted(new))
        languages, scores = [], []
        for own in words:
            if not own:
                languages.append(UNKNOWN)
                scores.append(0.0)
                continue
            total = self.sums[np.fromiter(map(self.row.__getitem__, own), np.int64, len(own))].sum(axis=0)
            best = int(total.argmax())
            languages.append(self.network.languages[best])
            scores.append(float(min(1.0, total[best] / total.sum())))
        return languages, scores


def _loaded(network: bytes) -> Identifier:
    return Identifier(pickle.loads(network))


def train_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang",
                    sample_docs: int = SAMPLE_DOCS, sample_words: int = SAMPLE_WORDS) -> ByteGru:
    """Train on about ``sample_docs`` labelled documents, as many of each language as there are.

    The sample is drawn by a hash of the id.  Of each document, ``sample_words`` words are
    taken, evenly over the whole text.  Every language is learned.  Rows without a text or a label
    are passed over; where none is left, the network knows no language and calls every text ``und``.
    """
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).alias("label")).where(
        "text is not null and label is not null")
    counts = known.groupBy("label").agg(F.count("label").alias("n")).limit(MAX_LANGUAGES + 1).collect()
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"{label_col} holds more than {MAX_LANGUAGES} different values")
    if not counts:
        return ByteGru([])
    share = F.create_map(*[F.lit(x) for r in counts for x in (r["label"], sample_docs / len(counts) / r["n"])])
    drawn = known.where(F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1_000_000)) < share[F.col("label")] * 1_000_000)

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            taken = []
            for text in batch["text"].to_pylist():
                all_words = words_of(text)
                taken.append(all_words[::max(1, len(all_words) // sample_words)][:sample_words])
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(taken, pa.list_(pa.string()))], ["label", "words"])

    languages = sorted(r["label"] for r in counts)
    number = {language: i for i, language in enumerate(languages)}
    pairs = sorted((s, number[r["label"]]) for r in drawn.select("label", "text").mapInArrow(
        words, "label string, words array<string>").toLocalIterator() for w in r["words"] for s in stretches_of(w))
    network = ByteGru(languages)
    if pairs:
        network.train([s for s, _ in pairs], np.array([label for _, label in pairs]))
    return network


def with_language(docs: DataFrame, network: ByteGru, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of each row's whole text.

    A text that is null or has no letter is ``und`` with score 0.  Repeated and null ids are
    rows like any other.  Other columns are not read.
    """
    predicted = language_of(docs.sparkSession, network)(F.col(text_col))
    return docs.select(F.col(id_col).alias("doc_id"), predicted.alias("found")).select("doc_id", "found.*")


def language_of(spark: SparkSession, network: ByteGru):
    """A function of a text column that gives a struct of ``lang_pred`` and ``score``.

    Spark would call it again for each filter and column that uses its result; declared
    non-deterministic, it reads each text once.
    """
    sent = spark.sparkContext.broadcast(pickle.dumps(network))

    @F.arrow_udf("lang_pred string, score double")
    def found(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        identifier = tool(_loaded, sent.value)
        for batch in texts:
            languages, scores = [], []
            for at in range(0, len(batch), TEXTS):
                part = identifier.identify(batch.slice(at, TEXTS).to_pylist())
                languages += part[0]
                scores += part[1]
            yield pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                                             ["lang_pred", "score"])

    return found.asNondeterministic()


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, by a network trained on three quarters of them.

    ``held_out`` marks the quarter that training never sees.
    """
    docs = documents(spark, base_dir)
    held_out: Column = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    network = train_languages(docs.where(~held_out))
    return with_language(docs, network).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
