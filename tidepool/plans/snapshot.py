"""Versioned table snapshots: write a new version, then switch to it.

A table is a folder of versions, ``<root>/version-00000001`` and so on.  A
change never rewrites the version being read; it writes the next version, and
Spark's commit marker (``_SUCCESS``) makes that version visible.  Readers take
the highest committed version.  The folder works on any Hadoop file system;
one writer per table is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.session import run_folder

_PREFIX = "version-"


def written_once(df: DataFrame, job: str) -> DataFrame:
    """``df`` as a table in the shared work folder, so later steps read it instead of computing it."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX):
            marker = spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                found.append(int(name[len(_PREFIX):]))
    return sorted(found)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{_PREFIX}{version:08d}"


def current_path(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return version_path(root, versions[-1]) if versions else None


def read_current(spark: SparkSession, root: str) -> DataFrame:
    path = current_path(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed snapshot under {root}")
    return spark.read.parquet(path)


def write_snapshot(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next version of the table at ``root``; returns its path.

    ``df`` may read the current version: the new one goes to a fresh folder.
    """
    spark = df.sparkSession
    versions = committed_versions(spark, root)
    path = version_path(root, (versions[-1] + 1) if versions else 1)
    df.write.mode("error").parquet(path)
    return path
