"""Helpers that several operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import run_folder

#: Runs of space and the control characters tab to carriage return.
WHITE_SPACE = r"[ \t-\r]+"
#: Characters of text that a task works on together.
CHARS_AT_ONCE = 1 << 20
#: Whether Spark removes a query's shuffle files once the query has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, job: str = "work", path: str | None = None) -> DataFrame:
    """Write ``df`` to the shared work folder, or to ``path``, and read it back.

    Later steps then read the table instead of computing it again, and a lost
    executor costs only the tasks that it ran.  The shuffle files of the write are
    removed with its end, so a job of many steps holds those of one step at a time.
    """
    spark = df.sparkSession
    path = path or run_folder(spark, job)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def remove_stored(spark: SparkSession, path: str) -> None:
    """Remove a table that the caller stored at a new ``run_folder`` and no longer reads."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column, separators: str = WHITE_SPACE) -> Column:
    """The words of a text; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def with_size_checked_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows.

    A larger table comes back unmarked and is joined by a shuffle; the joined
    rows are the same.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def with_found(docs: DataFrame, found: DataFrame, id_col: str, max_rows: int = 1_000_000) -> DataFrame:
    """``docs`` left-joined to ``found`` (column ``_doc``), where ``found`` covers part of the ids.

    With at most ``max_rows`` ids to look for, only the texts that have a match
    are shuffled; beyond that all are.  The joined rows are the same.
    """
    same = F.col(id_col) == F.col("_doc")
    if found.limit(max_rows + 1).count() > max_rows:
        return docs.join(found, same, "left")
    ids = F.broadcast(found.select(F.col("_doc").alias(id_col)).distinct())
    return docs.join(ids, id_col, "left_semi").join(found, same).unionByName(
        docs.join(ids, id_col, "left_anti"), allowMissingColumns=True)


def text_groups(texts: Iterable[str], most: int = CHARS_AT_ONCE) -> Iterator[list[str]]:
    """The texts in order, in lists of about ``most`` characters."""
    group, chars = [], 0
    for text in texts:
        group.append(text)
        chars += len(text)
        if chars >= most:
            yield group
            group, chars = [], 0
    if group:
        yield group
