"""Keyed tables: upsert, delete, lookup and change-log merge by id.

A base table ``students(id, name, addr)`` and a change log
``student_changes(seq, op, id, name, addr)`` are combined with joins on the
key, never row by row.  The latest change per id is a hash aggregate
(``max_by`` on seq); applying it is an anti join plus a union.  Results are
written as a new snapshot version and read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.plans.prefix import DEFAULT_ROWS_PER_CHUNK, ChunkedScan
from tidepool.plans.snapshot import read_current, write_snapshot
from tidepool.session import run_folder
from tidepool.sources.tables import read_table

COLUMNS = ["id", "name", "addr"]
VALID_OPS = ("upsert", "delete")


def _latest(changes: DataFrame) -> DataFrame:
    """The change with the greatest seq per id: its op, name and addr."""
    last = F.max_by(F.struct("op", "name", "addr"), "seq")
    return changes.groupBy("id").agg(last.alias("c")).select(
        "id", F.col("c.op").alias("op"), F.col("c.name").alias("name"),
        F.col("c.addr").alias("addr"))


def upsert(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Insert or replace rows from the latest 'upsert' per id."""
    latest = _latest(changes.where(F.col("op") == "upsert")).select(*COLUMNS)
    return base.select(*COLUMNS).join(latest, "id", "left_anti").unionByName(latest)


def delete(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Drop rows whose id has a 'delete'."""
    ids = changes.where(F.col("op") == "delete").select("id")
    return base.select(*COLUMNS).join(ids, "id", "left_anti")


def lookup(base: DataFrame, keys: DataFrame) -> DataFrame:
    """Base rows whose id is among ``keys.id``."""
    return base.select(*COLUMNS).join(keys.select("id"), "id", "left_semi")


def merge(base: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply the whole change log; returns (next snapshot, rejected changes)."""
    valid = changes.where(F.col("op").isin(*VALID_OPS))
    rejected = changes.where(~F.col("op").isin(*VALID_OPS) | F.col("op").isNull())
    latest = _latest(valid)
    kept = base.select(*COLUMNS).join(latest.select("id"), "id", "left_anti")
    upserted = latest.where(F.col("op") == "upsert").select(*COLUMNS)
    return kept.unionByName(upserted), rejected.select("seq", "op", "id", "name", "addr")


def history(base: DataFrame, changes: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Every version of every row, with the changes that opened and closed it.

    A version ends at the id's next valid change, whatever that is.  Rows of ``base``
    have no opening change, and open versions no closing one.
    """
    valid = changes.where(F.col("op").isin(*VALID_OPS) & F.col("id").isNotNull())
    scan = ChunkedScan(valid.select("seq", "op", *COLUMNS), ["id"], "seq", rows_per_chunk)
    inside = scan.rows.withColumn("next", F.lead("seq").over(scan.ordered()))
    written = scan.carry(inside, [F.min("seq").alias("first")],
                         lambda by_key, earlier: [F.lead("first").over(by_key).alias("later")], from_source=True)
    opened = written.where(F.col("op") == "upsert").select(
        *COLUMNS, F.col("seq").alias("valid_from_seq"), F.coalesce("next", "later").alias("valid_to_seq"))
    first = valid.groupBy("id").agg(F.min("seq").alias("valid_to_seq"))
    return base.select(*COLUMNS, F.lit(None).cast("long").alias("valid_from_seq")).join(
        first, "id", "left").unionByName(opened)


def _snapshot(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    root = run_folder(spark, job)
    write_snapshot(df, root)
    return read_current(spark, root)


def student_upsert(spark: SparkSession, folder: str) -> DataFrame:
    df = upsert(read_table(spark, folder, "students"), read_table(spark, folder, "student_changes"))
    return _snapshot(spark, df, "students")


def student_delete(spark: SparkSession, folder: str) -> DataFrame:
    df = delete(read_table(spark, folder, "students"), read_table(spark, folder, "student_changes"))
    return _snapshot(spark, df, "students")


def student_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return lookup(read_table(spark, folder, "students"), read_table(spark, folder, "student_changes"))


def student_merge_changes(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "students")
    result, rejected = merge(read_table(spark, folder, "students"),
                             read_table(spark, folder, "student_changes"))
    rejected.write.mode("error").parquet(f"{root}-quarantine")
    write_snapshot(result, root)
    return read_current(spark, root)


def student_history(spark: SparkSession, folder: str) -> DataFrame:
    return history(read_table(spark, folder, "students"), read_table(spark, folder, "student_changes"))


UPSERT_SQL = """
WITH u AS (SELECT id, arg_max(struct_pack(name, addr), seq) AS r
           FROM student_changes WHERE op = 'upsert' GROUP BY id)
SELECT id, name, addr FROM students WHERE id NOT IN (SELECT id FROM u)
UNION ALL SELECT id, r.name, r.addr FROM u"""

DELETE_SQL = """
SELECT id, name, addr FROM students
WHERE id NOT IN (SELECT id FROM student_changes WHERE op = 'delete')"""

LOOKUP_SQL = """
SELECT id, name, addr FROM students WHERE id IN (SELECT id FROM student_changes)"""

MERGE_SQL = """
WITH l AS (SELECT id, arg_max(struct_pack(op, name, addr), seq) AS r
           FROM student_changes WHERE op IN ('upsert', 'delete') GROUP BY id)
SELECT id, name, addr FROM students WHERE id NOT IN (SELECT id FROM l)
UNION ALL SELECT id, r.name, r.addr FROM l WHERE r.op = 'upsert'"""

HISTORY_SQL = """
WITH c AS (SELECT *, lead(seq) OVER (PARTITION BY id ORDER BY seq) AS next
           FROM student_changes WHERE op IN ('upsert', 'delete'))
SELECT id, name, addr, NULL, (SELECT min(seq) FROM c WHERE c.id = s.id) FROM students s
UNION ALL SELECT id, name, addr, seq, next FROM c WHERE op = 'upsert'"""
