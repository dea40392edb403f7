"""From raw documents to training sequences: language, recurring lines, near-copies, packing.

Each stage takes ``(spark, docs, base_dir)`` and returns a DataFrame.  It is written as
Parquet and read again for the next one.  All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.common import documents, stored
from rillet.llm.languages import UNKNOWN, language_of, train_languages
from rillet.llm.line_templates import drop_recurring_lines
from rillet.llm.near_duplicates import near_duplicates
from rillet.llm.packing import pack_documents


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without a letter, and so without a language; the network fills in missing ``lang`` values."""
    found = language_of(spark, train_languages(docs))(F.col("text"))
    named = docs.withColumn("_found", found).where(F.col("_found.lang_pred") != UNKNOWN)
    return named.withColumn("lang", F.coalesce("lang", "_found.lang_pred")).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep each recurring line in its first document only; documents with nothing left go."""
    rest = drop_recurring_lines(docs).where(F.length(F.btrim("text")) > 0)
    return rest.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the first document of each group of near-copies (similarity 0.8 or more)."""
    kept = near_duplicates(docs).where("kept").select("doc_id")
    return docs.where("doc_id is null").unionByName(docs.join(kept.distinct(), "doc_id", "left_semi").select(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("languages", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = documents(spark, base_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, base_dir), f"pipeline_{name}")
    return STAGES[-1][1](spark, docs, base_dir)
