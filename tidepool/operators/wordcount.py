"""Word counts over text lines.

Tokens are split on the space character only (see ``space_tokens``); the
count is ``explode`` then a hash aggregate, so each map task combines its own
tokens before the shuffle and a very common word costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.text import space_tokens
from tidepool.plans.snapshot import written_once
from tidepool.sources.tables import read_table


def tokens(lines: DataFrame, column: str = "value") -> DataFrame:
    return lines.select(F.explode(space_tokens(column)).alias("word"))


def word_counts(lines: DataFrame, column: str = "value") -> DataFrame:
    return tokens(lines, column).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Plain-text files, one row per line in column ``value``; only a line feed ends a line."""
    return spark.read.option("lineSep", "\n").text(path)


def read_named_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines (``value``) of text files kept in folders ``file=<name>``, with the name in column ``file``."""
    return spark.read.option("lineSep", "\n").schema("value string, file string").text(path)


def word_weights(lines: DataFrame) -> DataFrame:
    """``file, word, count, weight``: how much each word sets its file apart from the others.

    The weight is the word's count in the file, times the logarithm of the number of
    files over the number of files that hold the word.  ``lines`` has columns ``file``
    and ``value``.
    """
    counts = written_once(lines.select("file", F.explode(space_tokens("value")).alias("word"))
                          .groupBy("file", "word").agg(F.count(F.lit(1)).alias("count")), "file-words")
    files = counts.select("file").distinct().count()
    holders = counts.groupBy("word").agg(F.count(F.lit(1)).alias("holders"))
    return counts.join(holders, "word").select(
        "file", "word", "count", (F.col("count") * F.log(F.lit(float(files)) / F.col("holders"))).alias("weight"))


def text_word_count(spark: SparkSession, folder: str) -> DataFrame:
    return word_counts(read_table(spark, folder, "text_lines"))


WORD_COUNT_SQL = """
WITH t AS (
  SELECT CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM text_lines)
SELECT w AS word, count(*) AS count FROM (SELECT unnest(toks) AS w FROM t) GROUP BY w"""
