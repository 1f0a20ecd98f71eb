"""Reading the input tables, as batches or as file streams.

A folder holds one Parquet file per table, ``<folder>/<name>.parquet``.  The
batch reader lets Catalyst prune columns and push filters into the scan; the
stream reader replays the same file as a bounded stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one table."""
    return spark.read.parquet(table_path(folder, name))


def read_table_stream(spark: SparkSession, folder: str, name: str,
                      max_files_per_trigger: int | None = None, schema=None) -> DataFrame:
    """One table as a file stream.

    A table stored as a folder is streamed as that folder.  A table stored as
    one file is streamed from its parent folder with a name filter, so new
    files named ``<name>*.parquet`` join it.  The schema comes from the
    existing table, since streams do not infer it.
    """
    schema = schema or read_table(spark, folder, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(folder, name)
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(folder)
