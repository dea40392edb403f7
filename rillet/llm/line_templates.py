"""Recurring lines, found by a log-template tree and dropped from all documents but the first.

A line that is equal in two documents recurs.  So that lines which differ in a name or a number are found
too, each line is sent down a tree of fixed depth: by its number of words, then by its first three words, where
words with digits count as variable fields.  The lines that reach a leaf are compared word by word: a
place where one word holds the majority keeps that word, every other place is a variable field.  A line
belongs to this template if it agrees with most of its fixed words.  Two such lines may well say
different things, so a template recurs only if many documents hold it.

Sentences of longer lines are compared as well.  A run of recurring sentences with more
than 50 words is a recurring passage, wherever its lines begin and end.

Everything is counted in grouped tables of hashes, so no leaf has to fit in one task.  Each text is parsed
once for them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType
from xxhash import xxh3_64_intdigest

from rillet.functions.text import tokenize_whitespace
from rillet.llm.common import TEXTS, documents, forget_tools, stored
from rillet.operators.joins import bounded_broadcast

LEADING_WORDS = 3
FIELD = "<*>"
DIGIT = re.compile("[0-9]")
SENTENCE_END = re.compile(r"[.!?][\"')\]]*\s+|[。！？]\s*")
# Thai, Lao, Burmese, Khmer, Japanese and Chinese stand without spaces; two letters count as a word.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]")
PASSAGE_WORDS = 50
# Documents that must hold a template before lines that are merely alike are dropped.
TEMPLATE_DOCS = 10
# Leaves to look at, templated forms and recurring lines are broadcast up to this number (8 or 16 bytes
# each), and shuffled beyond.
BROADCAST_LEAVES = 500_000


def sentences(line: str) -> list[str]:
    """The sentences of a line, each with the space after it."""
    ends = [m.end() for m in SENTENCE_END.finditer(line)]
    if not ends or ends[-1] < len(line):
        ends.append(len(line))
    return [line[a:b] for a, b in zip([0, *ends], ends)]


def length(text: str) -> int:
    """The number of words."""
    return len(text.split()) + (0 if text.isascii() else len(UNSPACED.findall(text)) // 2)


def leaf(words: list[str]) -> int | None:
    """A hash of the leaf that a line is sent to; None for lines that are too short for a template."""
    if len(words) <= LEADING_WORDS:
        return None
    first = words[:LEADING_WORDS]
    if DIGIT.search("".join(first)):
        first = [FIELD if DIGIT.search(w) else w for w in first]
    return signed(xxh3_64_intdigest(f"{len(words)} {' '.join(first)}"))


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _lines(texts: DataFrame) -> DataFrame:
    """Hashes of all lines, numbered down from -1, and of the sentences of lines that have several, numbered up from 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_tools()
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                part = batch.slice(at, TEXTS)
                of, numbers, leaves, forms = [], [], [], []
                for i, text in enumerate(part["_text"].to_pylist()):
                    count = 0
                    for number, line in enumerate(text.split("\n")):
                        words = line.split()
                        if not words:
                            continue
                        numbers.append(-1 - number)
                        leaves.append(leaf(words))
                        joined = " ".join(words)
                        forms.append(xxh3_64_intdigest(joined))
                        parts = sentences(line)
                        if len(parts) > 1:
                            numbers += range(count, count + len(parts))
                            leaves += [None] * len(parts)
                            if joined == line:      # single spaces: nothing to even out but the one at each end
                                forms += [xxh3_64_intdigest(p.rstrip()) for p in parts]
                            else:
                                forms += [xxh3_64_intdigest(" ".join(p.split())) for p in parts]
                            count += len(parts)
                    of += [i] * (len(numbers) - len(of))
                if numbers:
                    own = part.select(["_id", "_text_key"]).take(pa.array(of))
                    yield pa.RecordBatch.from_arrays(
                        [own["_id"], own["_text_key"], pa.array(numbers, pa.int32()), pa.array(leaves, pa.int64()),
                         pa.array(np.array(forms, np.uint64).view(np.int64))], ["_id", "_text_key", "line_no", "leaf", "form"])

    return texts.where("_text is not null").select("_id", "_text_key", "_text").mapInArrow(
        run, "_id long, _text_key long, line_no int, leaf long, form long")


def _templated_forms(texts: DataFrame, lines: DataFrame, agreement: float, template_docs: int) -> DataFrame:
    """``leaf, form`` of the lines that belong to the template of a leaf with enough lines for it."""
    leaves = lines.where("leaf is not null").groupBy("leaf").agg(
        F.min("form").alias("a"), F.max("form").alias("b"), F.count(F.lit(1)).alias("n")
    ).where((F.col("a") != F.col("b")) & (F.col("n") >= template_docs)).select("leaf")
    leaves = bounded_broadcast(stored(leaves, "line_templates"), BROADCAST_LEAVES)
    # One line stands for all that are equal.
    examples = lines.join(leaves, "leaf").groupBy("leaf", "form").agg(F.min(F.struct("_id", "_text_key", "line_no")).alias("at"))
    asked = examples.select("leaf", "form", "at.*").withColumnsRenamed({"_id": "_doc", "_text_key": "_key"})
    found = asked.join(texts, (F.col("_doc") == F.col("_id")) & (F.col("_key") == F.col("_text_key")))
    line = F.get(F.split("_text", "\n"), -1 - F.col("line_no"))
    # Repeated rows of a document give the same line again.
    words = stored(found.select("leaf", "form", F.posexplode(tokenize_whitespace(line)).alias("place", "word"))
                   .select("leaf", "form", "place", F.xxhash64("word").alias("word")).distinct(), "line_templates")
    template = words.groupBy("leaf", "place", "word").agg(F.count("form").alias("votes")).groupBy("leaf", "place").agg(
        F.max_by("word", F.struct("votes", "word")).alias("fixed"), F.max("votes").alias("top"), F.sum("votes").alias("of_all")
    ).where("2 * top > of_all").select("leaf", "place", "fixed")
    return words.join(template, ["leaf", "place"], "left").groupBy("leaf", "form").agg(
        F.count_if(F.col("word") == F.col("fixed")).alias("same"), F.count("fixed").alias("fixed"), F.count("place").alias("n")
    ).where((F.col("same") >= F.lit(agreement) * F.col("fixed")) & F.expr("2 * fixed > n")).select("leaf", "form")


def _recurring(rows: DataFrame, key: str, min_docs: int) -> DataFrame:
    """``key`` and its smallest id, for each value that at least ``min_docs`` documents hold."""
    ids = F.min("_id").alias("first"), F.max("_id").alias("last")
    if min_docs > 2:
        found = rows.select(key, "_id").distinct().groupBy(key).agg(*ids, F.count("_id").alias("n")).where(F.col("n") >= min_docs)
    else:
        found = rows.groupBy(key).agg(*ids)
    found = found.where("first != last").select(key, "first")
    return bounded_broadcast(stored(found, "line_templates"), BROADCAST_LEAVES)


def without(text: str, recurring: set[int]) -> tuple[str, int]:
    """A text without its recurring lines and passages, and how many lines lost something."""
    if max(recurring) < 0:      # whole lines only
        kept = [line for number, line in enumerate(text.split("\n"), 1) if -number not in recurring]
        return "\n".join(kept), len(recurring)
    lines, run, words, count = [], [], 0, 0
    gone: set[tuple[int, int]] = set()
    for number, line in enumerate(text.split("\n")):
        parts = sentences(line)
        lines.append(parts)
        for i, part in enumerate(parts):
            if -1 - number in recurring or len(parts) > 1 and count + i in recurring:
                run.append((number, i))
                words += length(part)
            elif part.strip():
                gone.update(run if words > PASSAGE_WORDS else ())
                run, words = [], 0
        count += len(parts) if len(parts) > 1 else 0
    gone.update(run if words > PASSAGE_WORDS else ())
    rest, lost = [], 0
    for number, parts in enumerate(lines):
        left = [] if -1 - number in recurring else [p for i, p in enumerate(parts) if (number, i) not in gone]
        lost += len(left) < len(parts)
        if left:
            rest.append("".join(left) if left[-1] is parts[-1] else "".join(left).rstrip())
    return "\n".join(rest), lost


@F.arrow_udf(StructType().add("text", StringType()).add("lost", IntegerType()))
def _without(text: pa.Array, recurring: pa.Array) -> pa.Array:
    found = []
    for at in range(0, max(len(text), 1), TEXTS):
        cut = [(None, 0) if t is None else without(t, set(r))
               for t, r in zip(text.slice(at, TEXTS).to_pylist(), recurring.slice(at, TEXTS).to_pylist())]
        found.append(pa.StructArray.from_arrays(
            [pa.array([t for t, _ in cut], pa.string()), pa.array([n for _, n in cut], pa.int32())], ["text", "lost"]))
    return pa.concat_arrays(found)


def drop_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 2,
                         agreement: float = 0.8, dropped_col: str | None = None, template_docs: int = TEMPLATE_DOCS) -> DataFrame:
    """Drop each line that ``min_docs`` documents hold, or whose template ``template_docs`` hold, but for the smallest id.

    Returns the rows of ``docs`` with all their columns, the text without those lines, and
    in ``dropped_col``, if named, how many lines it lost in whole or in part.  Passages of more
    than 50 words go in the same way when they are part of other lines.  Blank lines
    stay, as do lines repeated only within one document.  Null texts stay null; rows without
    an id stay as they are.  A document that loses all its lines keeps an empty text.
    """
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))
    texts = row.select("_row", F.col(f"_row.`{id_col}`").cast("long").alias("_id"), F.col(f"_row.`{text_col}`").alias("_text"))
    texts = texts.withColumn("_text_key", F.xxhash64("_text"))
    known = texts.where("_id is not null").select("_id", "_text", "_text_key")
    lines = stored(_lines(known), "line_templates")
    place = ["_id", "_text_key", "line_no"]
    dropped = lines.join(_recurring(lines, "form", min_docs), "form").where("_id > first").select(place)
    templated = bounded_broadcast(stored(_templated_forms(known, lines, agreement, template_docs), "line_templates"), BROADCAST_LEAVES)
    alike = lines.where("leaf is not null").join(templated, ["leaf", "form"])
    dropped = dropped.union(alike.join(_recurring(alike, "leaf", template_docs), "leaf").where("_id > first").select(place))
    dropped = dropped.groupBy("_id", "_text_key").agg(F.collect_set("line_no").alias("_dropped"))
    joined = texts.join(dropped, ["_id", "_text_key"], "left")
    loses = F.col("_dropped").isNotNull()
    # Declared non-deterministic, so that a later filter on the text doesn't cut each text a second time.
    cut = _without.asNondeterministic()(F.when(loses, F.col("_text")), F.coalesce("_dropped", F.array().cast("array<int>")))
    joined = joined.withColumn("_cut", cut)
    rest = F.when(loses, F.col("_cut.text")).otherwise(F.col("_text"))
    columns: list[Column] = [rest.alias(c) if c == text_col else F.col(f"_row.`{c}`") for c in docs.columns]
    if dropped_col:
        columns.append(F.col("_cut.lost").alias(dropped_col))
    return joined.select(*columns)


def document_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that an earlier document holds, and how many it lost."""
    return drop_recurring_lines(documents(spark, base_dir).select("doc_id", "text"), dropped_col="dropped_lines")
