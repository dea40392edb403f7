"""Jobs over (word, frequency) records of a word-count stream (``word_tallies``).

Words are compared exactly: case and trailing spaces make different words.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.aggregates import group_sum
from rillet.operators.changelog import filter_changelog, retract_changelog
from rillet.operators.udfs import scalar_function
from rillet.tables import read_table


def tallies(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "word_tallies")


def word_frequency_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Relational grouped sum of frequencies per word, stated in SQL over a named view."""
    tallies(spark, base_dir).createOrReplaceTempView("word_tallies")
    return spark.sql(WORD_FREQUENCY_SUM_SPARK_SQL)


WORD_FREQUENCY_SUM_SPARK_SQL = """
SELECT word, CAST(sum(frequency) AS BIGINT) AS frequency FROM word_tallies GROUP BY word
"""


def word_frequency_sum_expr(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same grouped sum in the expression API."""
    return group_sum(tallies(spark, base_dir), ["word"], "frequency")


def word_frequency_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The grouped frequency sum as a retract changelog, in arrival order."""
    return retract_changelog(tallies(spark, base_dir), "word", "seq", "frequency")


def word_frequency_having(spark: SparkSession, base_dir: str, value: int = 2) -> DataFrame:
    """The changelog filtered to frequency ``value``: a word can enter and later leave."""
    changes = retract_changelog(tallies(spark, base_dir), "word", "seq", "frequency")
    return filter_changelog(changes, F.col("frequency") == F.lit(value))


def _normalize(words: pd.Series) -> pd.Series:
    """User mapping: trim, fold case and compose accents (NFC) to get a grouping key."""
    return words.map(lambda w: None if w is None else unicodedata.normalize("NFC", w.strip()).casefold())


def _positive(freq: pd.Series) -> pd.Series:
    """User predicate: a tally that adds occurrences."""
    return freq.fillna(0) > 0


def word_tally_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """A user-written mapping and predicate with declared types, applied to every tally.

    ``key`` is the word folded by the user function; tallies that do not add
    occurrences are filtered out by the user predicate.
    """
    normalize = scalar_function(_normalize, "string")
    positive = scalar_function(_positive, "boolean")
    t = tallies(spark, base_dir)
    return t.filter(positive(F.col("frequency"))).select("seq", "word", "frequency",
                                                          normalize(F.col("word")).alias("key"))


# ------------------------------------------------------------- DuckDB SQL ---

FREQUENCY_SUM_SQL = """
SELECT word, CAST(sum(frequency) AS BIGINT) AS frequency FROM word_tallies GROUP BY word
"""

_CHANGELOG_SQL = """
WITH r AS (
  SELECT seq, word,
         sum(frequency) OVER (PARTITION BY word ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cur,
         sum(frequency) OVER (PARTITION BY word ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev,
         count(*) OVER (PARTITION BY word ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM word_tallies
), c AS (
  SELECT seq, true AS is_add, word, CAST(cur AS BIGINT) AS frequency FROM r
  WHERE before = 0 OR cur IS DISTINCT FROM prev
  UNION ALL
  SELECT seq, false AS is_add, word, CAST(prev AS BIGINT) AS frequency FROM r
  WHERE before > 0 AND cur IS DISTINCT FROM prev
)
"""

CHANGELOG_SQL = _CHANGELOG_SQL + "SELECT * FROM c"

HAVING_SQL = _CHANGELOG_SQL + "SELECT * FROM c WHERE frequency = 2"

UPSERT_TABLE_SQL = """
SELECT word, CAST(sum(frequency) AS BIGINT) AS frequency, max(seq) AS updated_seq FROM word_tallies GROUP BY word
"""
