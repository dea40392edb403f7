"""Jobs over lines of text files (``text_lines``: file_path, line_no, value).

Two tokenizers are in use: ``tokenize_space`` cuts at single spaces like
Java's ``split(" ")`` and ``tokenize_whitespace`` cuts at runs of Unicode
whitespace like Python's ``str.split()``.  Words are compared exactly: case,
accents and Unicode normalisation form all matter.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions.text import contains_token, parent_folder, tokenize_space, tokenize_whitespace
from rillet.operators.aggregates import explode_tokens, heavy_hitters, keyed_reduce, top_k, word_count
from rillet.operators.ordered import Running, running_aggregates
from rillet.operators.udfs import flat_map
from rillet.session import checkpoint_root, run_folder
from rillet.sinks.files import read_text_with_files, write_rolling_text, write_text_files
from rillet.tables import read_table

BLOCK_LINES = 1024
INDEX_FOLDERS = 16


def lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "text_lines")


def tokenize_space_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each line cut at single spaces, empty pieces kept except trailing ones."""
    return lines(spark, base_dir).select("file_path", "line_no", tokenize_space("value").alias("tokens"))


def tokenize_whitespace_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each line cut at runs of Unicode whitespace, with no empty tokens."""
    return lines(spark, base_dir).select("file_path", "line_no", tokenize_whitespace("value").alias("tokens"))


def space_word_count(df: DataFrame, value: str = "value") -> DataFrame:
    return word_count(explode_tokens(df, tokenize_space(value)))


def word_count_files(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Batch word count over lines split at single spaces, written as a word-count folder.

    The folder holds one ``word<TAB>count`` line per word, under a run-stamped
    path when ``output_dir`` is not given.
    """
    counts = space_word_count(lines(spark, base_dir))
    out = output_dir or run_folder(spark, "word_count_files")
    write_text_files(counts.select(F.concat_ws("\t", "word", F.col("count").cast("string")).alias("line")),
                     "line", out)
    return read_word_counts(spark, out)


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read a word-count folder back: the count follows the last tab of each line.

    Words come from lines, so they hold no line breaks, but they may hold tabs.
    """
    pattern = r"(?s)^(.*)\t([0-9]+)\z"
    back = spark.read.option("lineSep", "\n").text(path)
    return back.select(F.regexp_extract("value", pattern, 1).alias("word"),
                       F.regexp_extract("value", pattern, 2).cast("long").alias("count"))


def write_word_index(df: DataFrame, path: str, folders: int = INDEX_FOLDERS) -> None:
    """Write an inverted index of ``file_path, line_no, value``: per word and file, how often and on which lines.

    Words are dealt to ``folders`` folders by a hash and sorted inside, so that a search for one word opens the files
    of one folder and reads the parts of them that may hold it.
    """
    tokens = df.select("file_path", "line_no", F.explode(tokenize_whitespace("value")).alias("word"))
    # Counting by line first keeps a word that fills a file from piling up.
    by_line = tokens.groupBy("word", "file_path", "line_no").agg(F.count(F.lit(1)).alias("n"))
    index = by_line.groupBy("word", "file_path").agg(
        F.sum("n").alias("occurrences"), F.array_sort(F.collect_list("line_no")).alias("line_nos"))
    folder = _index_folder(F.col("word"), folders)
    (index.withColumn("folder", folder).repartitionByRange("folder", "word", "file_path")
     .sortWithinPartitions("folder", "word", "file_path").write.partitionBy("folder").parquet(path))


def _index_folder(word: Column, folders: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(folders)).cast("int")


def find_word(spark: SparkSession, path: str, word: str, folders: int = INDEX_FOLDERS) -> DataFrame:
    """The files that hold ``word``, from an index that ``write_word_index`` wrote with as many ``folders``."""
    index = spark.read.parquet(path)
    return index.where((F.col("folder") == _index_folder(F.lit(word), folders)) & (F.col("word") == F.lit(word))).drop("folder")


def word_file_index(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """For every word, the files that hold it, how often, and on which lines; written as a search index."""
    out = out_dir or run_folder(spark, "word_file_index")
    write_word_index(lines(spark, base_dir), out)
    return spark.read.parquet(out).drop("folder")


def file_keywords(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most telling words of every file: frequent in it, and found in few others.

    A word scores its occurrences times ``ln((files + 1) / files with the word)``, rounded to 6 decimals; ties go by
    word.  Files without words have no row.
    """
    checkpoint_root(df.sparkSession)
    counts = (df.select("file_path", F.explode(tokenize_whitespace("value")).alias("word"))
              .groupBy("file_path", "word").agg(F.count(F.lit(1)).alias("occurrences")).checkpoint())
    files = counts.select("file_path").distinct().count()
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("_files"))
    score = F.round(F.col("occurrences") * F.log(F.lit(float(files + 1)) / F.col("_files")), 6)
    best = Window.partitionBy("file_path").orderBy(F.desc("score"), "word")
    return (counts.join(spread, "word").withColumn("score", score).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k).select("file_path", "rank", "word", "occurrences", "score"))


def text_file_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """Describe every text file by its ten most telling words."""
    return file_keywords(lines(spark, base_dir))


def word_count_folder(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Word count over every text file in a folder, plain or gzip, written as a word-count folder."""
    counts = space_word_count(read_text_with_files(spark, input_dir))
    write_text_files(counts.select(F.concat_ws("\t", "word", F.col("count").cast("string")).alias("line")),
                     "line", output_dir)
    return counts


def word_count_whitespace(spark: SparkSession, base_dir: str, output_dir: str | None = None,
                          max_records: int = 5_000_000) -> DataFrame:
    """Word count over whitespace runs, summed per word by a keyed reduce, written as rolling part files.

    Part files are named ``wordcount-<...>.txt`` and roll over every
    ``max_records`` lines.
    """
    ones = explode_tokens(lines(spark, base_dir), tokenize_whitespace("value")).withColumn("count", F.lit(1))
    counts = keyed_reduce(ones, ["word"], "count", "sum").withColumn("count", F.col("count").cast("long"))
    out = output_dir or run_folder(spark, "word_count_whitespace")
    rendered = counts.select(F.format_string("(%s,%d)", "word", "count").alias("value"))
    write_rolling_text(rendered, out, prefix="wordcount", max_records=max_records)
    pattern = r"(?s)^\((.*),([0-9]+)\)\z"
    back = spark.read.option("lineSep", "\n").text(out)
    return back.select(F.regexp_extract("value", pattern, 1).alias("word"),
                       F.regexp_extract("value", pattern, 2).cast("long").alias("count"))


def word_count_blocklist(spark: SparkSession, base_dir: str, blocked: tuple[str, ...] = ("TMD",)) -> DataFrame:
    """Word count that drops blocked tokens (exact, case-sensitive) before counting."""
    tokens = explode_tokens(lines(spark, base_dir), tokenize_space("value"))
    return word_count(tokens.filter(~F.col("word").isin(*blocked)))


@dataclass
class QuarantinedCount:
    counts: DataFrame
    quarantine_path: str
    quarantined_lines: int


def poison_quarantine_job(spark: SparkSession, base_dir: str, poison: str = "bug",
                          quarantine_path: str | None = None) -> QuarantinedCount:
    """Word count that diverts lines holding the poison token instead of failing.

    Poisoned lines are written with their file and line number to the
    quarantine folder and counted; all other lines are counted as usual.
    """
    tagged = lines(spark, base_dir).withColumn("tokens", tokenize_space("value")).withColumn(
        "poisoned", contains_token(F.col("tokens"), poison))
    path = quarantine_path or run_folder(spark, "word_count_poison_quarantine")
    tagged.filter("poisoned").select("file_path", "line_no", "value").write.parquet(path)
    quarantined = spark.read.parquet(path).count()
    counts = word_count(explode_tokens(tagged.filter(~F.col("poisoned")), F.col("tokens")))
    return QuarantinedCount(counts, path, quarantined)


def word_count_poison_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of the lines without the poison token ``bug``; poisoned lines are quarantined."""
    return poison_quarantine_job(spark, base_dir).counts


def word_count_running(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every token occurrence with the word's count so far, in file, line and position order.

    The order is cut into blocks of lines per file, so a frequent word is
    spread over many tasks (see ``rillet.operators.ordered``).
    """
    tokens = explode_tokens(lines(spark, base_dir), tokenize_space("value"),
                            keep=["file_path", "line_no"], position="position")
    tokens = tokens.withColumn("_block", F.floor(F.col("line_no") / BLOCK_LINES).cast("int"))
    out = running_aggregates(tokens, ["word"], ["file_path", "line_no", "position"],
                             [Running("count", "count")], chunk_cols=["file_path", "_block"])
    return out.select("file_path", "line_no", "position", "word", F.col("count").cast("long"))


def top_words(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent whitespace tokens, ranked (ties by word in code-point order)."""
    counts = word_count(explode_tokens(lines(spark, base_dir), tokenize_whitespace("value")))
    return top_k(counts, k)


def distinct_words_approx(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per folder: exact line count and the approximate number of distinct words (HyperLogLog++)."""
    tokens = (lines(spark, base_dir)
              .select(parent_folder("file_path").alias("folder"),
                      F.posexplode_outer(tokenize_whitespace("value")).alias("pos", "word")))
    return tokens.groupBy("folder").agg(
        F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).alias("lines"),
        F.approx_count_distinct("word", rsd).alias("words"))


def heavy_hitter_words_approx(spark: SparkSession, base_dir: str, share: float = 0.001) -> DataFrame:
    """Words that make up at least ``share`` of all whitespace tokens, with their counts."""
    return heavy_hitters(explode_tokens(lines(spark, base_dir), tokenize_whitespace("value")), share)


def write_lines_read_back(spark: SparkSession, df: DataFrame, value: str, num_files: int,
                          path: str) -> DataFrame:
    """Write ``value`` as lines into ``num_files`` files of ``path``; read back ``file_no, value``."""
    write_text_files(df, value, path, num_files)
    back = read_text_with_files(spark, path, line_sep="\n")
    names = back.select("file_name").distinct()
    numbered = names.select("file_name", (F.row_number().over(Window.orderBy("file_name")) - 1)
                            .cast("int").alias("file_no"))
    # At most one row per written file: the size is bounded by num_files.
    return back.join(F.broadcast(numbered), "file_name").select("file_no", "value")


def text_files_write(spark: SparkSession, base_dir: str, num_files: int = 2) -> DataFrame:
    """Write every line into ``num_files`` files of a fresh run folder and read them back."""
    return write_lines_read_back(spark, lines(spark, base_dir), "value", num_files,
                                 run_folder(spark, "text_files_write"))


def _bigrams(record: dict):
    """User generator: each pair of adjacent whitespace tokens of a line."""
    words = (record["value"] or "").split()
    for i in range(len(words) - 1):
        yield {"file_path": record["file_path"], "line_no": record["line_no"], "position": i + 1,
               "first": words[i], "second": words[i + 1]}


def line_bigrams(spark: SparkSession, base_dir: str) -> DataFrame:
    """A user-written generator applied to every line: zero or more bigram rows per line."""
    return flat_map(lines(spark, base_dir), _bigrams,
                    "file_path string, line_no int, position int, first string, second string")


# ------------------------------------------------------------- DuckDB SQL ---

_SPACE_TOKENS = ("CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[] "
                 "ELSE string_split(rtrim(value, ' '), ' ') END")
_WS_TOKENS = ("regexp_extract_all(value, "
              "'[^\\p{Zs}\\t\\n\\x0B\\f\\r\\x1C-\\x1F\\x{85}\\x{2028}\\x{2029}]+')")

TOKENIZE_SPACE_SQL = f"SELECT file_path, line_no, {_SPACE_TOKENS} AS tokens FROM text_lines"

TOKENIZE_WHITESPACE_SQL = f"SELECT file_path, line_no, {_WS_TOKENS} AS tokens FROM text_lines"

SPACE_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count FROM (SELECT unnest({_SPACE_TOKENS}) AS word FROM text_lines) GROUP BY word
"""

WHITESPACE_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count FROM (SELECT unnest({_WS_TOKENS}) AS word FROM text_lines) GROUP BY word
"""

BLOCKLIST_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count FROM (SELECT unnest({_SPACE_TOKENS}) AS word FROM text_lines)
WHERE word <> 'TMD' GROUP BY word
"""

POISON_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count FROM (
  SELECT unnest(t) AS word FROM (SELECT {_SPACE_TOKENS} AS t FROM text_lines) WHERE NOT list_contains(t, 'bug'))
GROUP BY word
"""

RUNNING_WORD_COUNT_SQL = f"""
WITH t AS (
  SELECT file_path, line_no, CAST(generate_subscripts(tk, 1) AS INTEGER) AS position, unnest(tk) AS word
  FROM (SELECT file_path, line_no, {_SPACE_TOKENS} AS tk FROM text_lines))
SELECT file_path, line_no, position, word,
       count(*) OVER (PARTITION BY word ORDER BY file_path, line_no, position
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM t
"""

TOP_WORDS_SQL = f"""
WITH c AS (SELECT word, count(*) AS count FROM (SELECT unnest({_WS_TOKENS}) AS word FROM text_lines) GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word ASC) AS INTEGER) AS rank, word, count
FROM c ORDER BY count DESC, word ASC LIMIT 100
"""

WORD_INDEX_SQL = r"""
WITH t AS (
  SELECT file_path, line_no,
         unnest(regexp_extract_all(value, '[^\p{Zs}\t\n\x0B\f\r\x1C-\x1F\x{85}\x{2028}\x{2029}]+')) AS word
  FROM text_lines)
SELECT word, file_path, count(*) AS occurrences, list_sort(list(DISTINCT line_no)) AS line_nos
FROM t GROUP BY word, file_path
"""

FILE_KEYWORDS_SQL = r"""
WITH t AS (
  SELECT file_path, unnest(regexp_extract_all(value, '[^\p{Zs}\t\n\x0B\f\r\x1C-\x1F\x{85}\x{2028}\x{2029}]+')) AS word
  FROM text_lines
), c AS (SELECT file_path, word, count(*) AS occurrences FROM t GROUP BY ALL),
s AS (
  SELECT *, round(occurrences * ln(((SELECT count(DISTINCT file_path) FROM c) + 1) / count(*) OVER (PARTITION BY word)), 6) AS score
  FROM c)
SELECT file_path, CAST(row_number() OVER (PARTITION BY file_path ORDER BY score DESC, word) AS INTEGER) AS rank,
       word, occurrences, score
FROM s QUALIFY rank <= 10
"""
