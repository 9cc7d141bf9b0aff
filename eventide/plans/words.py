"""Word jobs over text lines: tokens with positions, batch counts and running counts.

Lines split on the single space character with the JVM's rules (see
``eventide.functions.text.split_dropping_trailing``): no trimming, case folding or
Unicode normalisation, so tabs, punctuation and both forms of a composed letter are
parts of tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import split_dropping_trailing
from eventide.operators.ordered import Running, running
from eventide.sources.tables import table


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as lines: ``file_name``, ``line_no`` (1-based) and ``value``.

    Line numbers need each file's lines in order, so a file is read whole by one task
    (``wholetext``): large inputs should come as many files, as rolled logs do.
    """
    files = spark.read.text(path, wholetext=True).withColumn("file_name", F.input_file_name())
    # A final newline ends the last line rather than starting an empty one.
    body = F.regexp_replace(F.col("value"), r"\n\z", "")
    lines = files.select(
        "file_name",
        F.posexplode(F.when(F.col("value") == "", F.array().cast("array<string>")).otherwise(F.split(body, "\n", -1))).alias("_i", "value"),
    )
    return lines.select("file_name", (F.col("_i") + 1).cast("bigint").alias("line_no"), "value")


def tokens(lines: DataFrame) -> DataFrame:
    """One row per token: ``file_name, line_no, pos`` (from 0) and ``token``."""
    parts = split_dropping_trailing("value", " ")
    out = lines.select("file_name", "line_no", F.posexplode(parts).alias("pos", "token"))
    return out.select("file_name", "line_no", F.col("pos").cast("int").alias("pos"), "token")


def word_counts(lines: DataFrame) -> DataFrame:
    """How often each token occurs over all lines (partial counts per task, then merged)."""
    words = lines.select(F.explode(split_dropping_trailing("value", " ")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def count_words_in_files(spark: SparkSession, path: str) -> DataFrame:
    """Word counts over all lines of the text files at ``path``; large files are split between tasks."""
    return word_counts(spark.read.option("lineSep", "\n").text(path))


def running_word_counts(lines: DataFrame) -> DataFrame:
    """After every token, the count of that word so far, in (file, line, position) order.

    A keyed running count; a very common word spans many balanced slices instead of
    filling one task.
    """
    toks = tokens(lines).withColumnRenamed("token", "word")
    return running(toks, ["file_name", "line_no", "pos"], [Running("cnt", "count")], keys=["word"]).select(
        "file_name", "line_no", "pos", "word", "cnt"
    )


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "word_lines", ["file_name", "line_no", "value"])


def tokenize_text(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of the note lines with their positions."""
    return tokens(_lines(spark, root))


def streaming_word_count(spark: SparkSession, root: str) -> DataFrame:
    """The per-word running count after every word, the trace a streaming count emits."""
    return running_word_counts(_lines(spark, root))


_TOKENS_CTE = """
p AS (SELECT file_name, line_no, CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                                      ELSE string_split(rtrim(value, ' '), ' ') END AS parts FROM word_lines),
t AS (SELECT file_name, line_no, CAST(i - 1 AS INTEGER) AS pos, parts[i] AS token
      FROM (SELECT *, unnest(range(1, len(parts) + 1)) AS i FROM p))"""

TOKENIZE_TEXT_SQL = f"WITH {_TOKENS_CTE} SELECT file_name, line_no, pos, token FROM t"

STREAMING_WORD_COUNT_SQL = f"""
WITH {_TOKENS_CTE}
SELECT file_name, line_no, pos, token AS word,
       count(*) OVER (PARTITION BY token ORDER BY file_name, line_no, pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cnt
FROM t
"""
