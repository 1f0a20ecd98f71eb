"""Column-family tables: versioned cells loaded into one map column per family.

Input: ``cells(row_key, family, qualifier, value, version)``.  The newest
version of each cell wins (on a version tie the greater value, and any text
over null): a ``max`` of ``struct(version, value is not null, value)`` per
(row_key, family, qualifier), combined map-side.  Rows are then pivoted into
one ``map<string,string>`` column per listed family with ``map_from_entries``.

A namespace is a Spark database and a family table a catalog table, both
created only when absent, with their files under the work folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.plans.snapshot import read_current, write_snapshot
from tidepool.session import run_folder, work_root
from tidepool.sources.tables import read_table

FAMILIES = ("info", "contact", "stats")
NEW_FAMILIES = ("info", "stats", "audit")
_EMPTY_MAP = "map<string,string>"


def validate(table: str, families) -> None:
    """Reject an empty table name or an empty family list."""
    if not table or not table.strip():
        raise ValueError("table name must not be empty")
    if not families or any(not f for f in families):
        raise ValueError("family list must not be empty")


def latest_cells(cells: DataFrame) -> DataFrame:
    newest = F.max(F.struct("version", F.col("value").isNotNull().alias("has"), "value"))
    return (cells.groupBy("row_key", "family", "qualifier").agg(newest.alias("c"))
            .select("row_key", "family", "qualifier", F.col("c.value").alias("value")))


def load_families(cells: DataFrame, families=FAMILIES) -> tuple[DataFrame, DataFrame]:
    """(one row per row_key with a map per family, cells of unlisted families)."""
    families = list(families)
    listed = F.col("family").isin(*families)
    latest = latest_cells(cells.where(listed))
    entry = F.struct("qualifier", "value")
    maps = [F.map_from_entries(F.collect_list(F.when(F.col("family") == f, entry))).alias(f)
            for f in families]
    table = latest.groupBy("row_key").agg(*maps)
    return table, cells.where(~listed)


def replace_families(table: DataFrame, families=NEW_FAMILIES) -> DataFrame:
    """Keep listed families, add new ones as empty maps, drop the rest."""
    cols = [F.col(f) if f in table.columns else F.create_map().cast(_EMPTY_MAP).alias(f)
            for f in families]
    return table.select("row_key", *cols)


def create_namespace(spark: SparkSession, namespace: str) -> bool:
    """Create the namespace if absent; True when it was created."""
    if spark.catalog.databaseExists(namespace):
        return False
    location = f"{work_root(spark)}/namespaces/{namespace}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{location}'")
    return True


def create_table(spark: SparkSession, namespace: str, table: str, rows: DataFrame) -> bool:
    """Save ``rows`` as ``namespace.table`` if the table is absent; True when created."""
    name = f"`{namespace}`.`{table}`"
    if spark.catalog.tableExists(f"{namespace}.{table}"):
        return False
    rows.write.mode("error").saveAsTable(name)
    return True


def drop_table(spark: SparkSession, namespace: str, table: str) -> bool:
    """Drop the table if present; True when it was dropped."""
    if not spark.catalog.tableExists(f"{namespace}.{table}"):
        return False
    spark.sql(f"DROP TABLE IF EXISTS `{namespace}`.`{table}`")
    return True


def family_table_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load cells into a family table in a fresh namespace and return the saved table."""
    validate("students", FAMILIES)
    namespace = f"tidepool_{uuid.uuid4().hex[:12]}"
    create_namespace(spark, namespace)
    table, rejected = load_families(read_table(spark, folder, "cells"))
    rejected.write.mode("error").parquet(f"{work_root(spark)}/namespaces/{namespace}.rejected")
    create_table(spark, namespace, "students", table)
    return spark.table(f"`{namespace}`.`students`")


def family_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the loaded table with the new family list as the next snapshot."""
    validate("students", NEW_FAMILIES)
    root = run_folder(spark, "family_table")
    table, _ = load_families(read_table(spark, folder, "cells"))
    write_snapshot(table, root)
    write_snapshot(replace_families(read_current(spark, root)), root)
    return read_current(spark, root)


def namespace_table_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Run the lifecycle once and report each step: action, target, outcome and rows."""
    namespace = f"tidepool_{uuid.uuid4().hex[:12]}"
    table = "students"
    steps = []
    for name, fams in (("", FAMILIES), (table, ())):
        try:
            validate(name, fams)
            steps.append(("validate", name, "accepted"))
        except ValueError:
            steps.append(("validate", name, "rejected"))
    steps.append(("create_namespace", namespace,
                  "created" if create_namespace(spark, namespace) else "exists"))
    steps.append(("create_namespace", namespace,
                  "created" if create_namespace(spark, namespace) else "exists"))
    loaded, _ = load_families(read_table(spark, folder, "cells"))
    steps.append(("create_table", f"{namespace}.{table}",
                  "created" if create_table(spark, namespace, table, loaded) else "exists"))
    steps.append(("create_table", f"{namespace}.{table}",
                  "created" if create_table(spark, namespace, table, loaded) else "exists"))
    rows = spark.table(f"`{namespace}`.`{table}`").count()
    steps.append(("drop_table", f"{namespace}.{table}",
                  "dropped" if drop_table(spark, namespace, table) else "absent"))
    steps.append(("drop_table", f"{namespace}.{table}",
                  "dropped" if drop_table(spark, namespace, table) else "absent"))
    report = [(i, a, t, o, rows if a == "create_table" else None)
              for i, (a, t, o) in enumerate(steps)]
    return spark.createDataFrame(
        report, "step int, action string, target string, outcome string, table_rows long")


FAMILY_LOAD_SQL = """
WITH c AS (SELECT row_key, family, qualifier,
                  arg_max_null(value, struct_pack(v := version, h := value IS NOT NULL, x := value)) AS value
           FROM cells WHERE family IN ('info', 'contact', 'stats')
           GROUP BY 1, 2, 3)
SELECT row_key,
       map_from_entries(coalesce(list(struct_pack(k := qualifier, v := value)) FILTER (family = 'info'), [])) AS info,
       map_from_entries(coalesce(list(struct_pack(k := qualifier, v := value)) FILTER (family = 'contact'), [])) AS contact,
       map_from_entries(coalesce(list(struct_pack(k := qualifier, v := value)) FILTER (family = 'stats'), [])) AS stats
FROM c GROUP BY row_key"""
