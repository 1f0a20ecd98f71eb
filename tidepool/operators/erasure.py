"""Erasing deleted students from every table that holds their data.

An id is erased if the last valid change to it is a deletion.  Its rows leave the
student table, the cells and the change log; the log keeps its deletions without
their personal fields, so that merging it again still gives the same students.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.tables import VALID_OPS
from tidepool.session import run_folder
from tidepool.sources.tables import read_table, table_path

#: The column that holds the student's id, for each table.
ID_COLUMNS = {"students": "id", "student_changes": "id", "cells": "row_key"}
#: The column of the report that counts a table's removed rows.
REPORTED = {"students": "student_rows", "student_changes": "change_rows", "cells": "cell_rows"}


def erased_ids(changes: DataFrame) -> DataFrame:
    """``id`` of the students whose last valid change is a deletion."""
    return (changes.where(F.col("op").isin(*VALID_OPS) & F.col("id").isNotNull())
            .groupBy("id").agg(F.max_by("op", "seq").alias("op")).where("op = 'delete'").select("id"))


def erase(tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write cleaned copies of the three ``tables`` to ``folder``; returns what was removed for each erased id.

    ``tables`` are never changed themselves.  On cleaned tables nothing more is removed.
    """
    spark = tables["students"].sparkSession
    erased_ids(tables["student_changes"]).write.parquet(f"{folder}/erased-ids")
    report = erased = spark.read.schema("id string").parquet(f"{folder}/erased-ids")
    for name, rows in tables.items():
        column = ID_COLUMNS[name]
        of_erased = rows.join(erased.withColumnRenamed("id", column), column, "left_semi").select(*rows.columns)
        kept = rows.join(erased.withColumnRenamed("id", column), column, "left_anti").select(*rows.columns)
        if name == "student_changes":
            deletion = F.col("op").eqNullSafe("delete")
            bare = of_erased.where(deletion).withColumns(
                {c: F.lit(None).cast(rows.schema[c].dataType) for c in ("name", "addr")})
            kept, of_erased = kept.unionByName(bare), of_erased.where(~deletion)
        kept.write.parquet(table_path(folder, name))
        removed = of_erased.groupBy(F.col(column).alias("id")).agg(F.count(F.lit(1)).alias(REPORTED[name]))
        report = report.join(removed, "id", "left")
    return report.select("id", *(F.coalesce(c, F.lit(0)).alias(c) for c in REPORTED.values()))


def student_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Clean all tables that name students; returns the removed rows of each erased student."""
    return erase({name: read_table(spark, folder, name) for name in ID_COLUMNS}, run_folder(spark, "erased-students"))


ERASURE_SQL = """
WITH last AS (SELECT id, arg_max(op, seq) AS op FROM student_changes
              WHERE op IN ('upsert', 'delete') AND id IS NOT NULL GROUP BY id)
SELECT id, (SELECT count(*) FROM students s WHERE s.id = last.id) AS student_rows,
       (SELECT count(*) FROM student_changes c WHERE c.id = last.id AND c.op IS DISTINCT FROM 'delete') AS change_rows,
       (SELECT count(*) FROM cells c WHERE c.row_key = last.id) AS cell_rows
FROM last WHERE op = 'delete'"""
