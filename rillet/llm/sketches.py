"""Document fingerprints that can be merged and compared whatever the lengths of the texts.

A fingerprint holds every word-shingle hash below a fixed share of the hash range, so its
size follows the text.  Two such sketches estimate how alike two texts are, or how much of
a short one a long one contains; the sketch of two texts together is the union of theirs.
The smallest hash is kept too, even above the threshold, so that a short text has one.

All of it is made of Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.common import documents, stored
from rillet.operators.joins import bounded_broadcast
from rillet.operators.ordered import CHUNK, with_chunks

# Share of the shingle hashes that a sketch keeps.
KEPT_SHARE = 1 / 8
BROADCAST_STRETCHES = 200_000


def sketch(text: Column, share: float = KEPT_SHARE) -> Column:
    """Sorted hashes of the kept five-word shingles of ``text``, in lower case; empty without words.

    A text with fewer than five words has one shingle.
    """
    limit = F.lit(int(-2**63 + share * 2**64))
    words = F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != "")

    def shingles(hashes: Column) -> Column:
        def five(word: Column, at: Column) -> Column:
            return F.xxhash64(word, *[F.get(hashes, at + F.lit(i)) for i in range(1, 5)])

        found = F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - F.lit(4), F.lit(1))), five)
        # Wrapped in a list so that each step is worked out once for each text.
        return F.transform(F.array(found), lambda all_: F.array_sort(F.array_distinct(F.concat(
            F.filter(all_, lambda h: h < limit), F.filter(F.array(F.array_min(all_)), lambda h: h.isNotNull())))))[0]

    return F.transform(F.array(F.transform(words, lambda w: F.xxhash64(w))), shingles)[0]


def merged(a: Column, b: Column, share: float = KEPT_SHARE) -> Column:
    """Sketch of two texts' shingles together, from the sketches of each."""
    limit = F.lit(int(-2**63 + share * 2**64))
    both = F.array_sort(F.array_union(a, b))
    return F.filter(both, lambda h, at: (h < limit) | (at == 0))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of all shingles of two texts that both have; 1 if neither has a word."""
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / union)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has as well; 1 if ``a`` has no word."""
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / F.size(a))


def as_text(hashes: Column) -> Column:
    """A sketch as a string of 16 hexadecimal digits per hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def with_next(df: DataFrame, order: str, ties: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` for each of ``columns``: its value in the next row by ``order``; the first row follows the last.

    The rows are cut into stretches of the order.  The first row of each stretch is also sent
    to the end of the stretch before it, so each stretch is worked through on its own.
    """
    rows = with_chunks(df.withColumn("_order", F.coalesce(F.col(order), F.lit(-2**63))), F.col("_order"))
    every = Window.orderBy(CHUNK)
    firsts = stored(rows.groupBy(CHUNK).agg(F.min("_order").alias("_first")), "stretches")     # one row per stretch
    firsts = firsts.select(CHUNK, "_first", F.coalesce(
        F.lag(CHUNK).over(every),
        F.max(CHUNK).over(every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("_before"))
    joined = rows.join(bounded_broadcast(firsts, BROADCAST_STRETCHES), CHUNK)
    sent = joined.withColumn("_sent", F.explode(F.when(
        F.col("_order") == F.col("_first"),
        F.array(F.struct(F.col(CHUNK).alias("to"), F.lit(False).alias("copy")),
                F.struct(F.col("_before").alias("to"), F.lit(True).alias("copy"))),
    ).otherwise(F.array(F.struct(F.col(CHUNK).alias("to"), F.lit(False).alias("copy"))))))
    stretch = Window.partitionBy("_sent.to").orderBy("_sent.copy", "_order", ties)
    return sent.select(*df.columns, "_sent", *[F.lead(c).over(stretch).alias(f"next_{c}") for c in columns]).where(
        "not _sent.copy").drop("_sent")


def compared_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint each text and an edited form of it: its second half replaced by the start of the next document.

    Returns one row per input row: ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, and the likeness of the fingerprint to that of
    the edited text (``near_edited``) and of the next document (``near_next``).  The next
    document is the one with the next larger id, after the last one the first; a null id
    comes before all others, and rows with equal ids are ordered by a hash of their text.
    Null texts are empty.  Other columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.withColumns({"key": F.xxhash64("text"), "sketch": sketch(F.col("text"))})
    half = F.expr("cast(floor(length(text) / 2) as int)")
    both = with_next(texts, "doc_id", "key", ["text", "sketch"]).select(
        "doc_id", "sketch", "next_sketch", F.length("text").cast("long").alias("n_chars"),
        F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half)).alias("edited"))
    both = both.withColumn("edited_sketch", sketch(F.col("edited")))
    return both.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("sketch")).alias("fingerprint"), as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next"))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return compared_fingerprints(documents(spark, base_dir))
