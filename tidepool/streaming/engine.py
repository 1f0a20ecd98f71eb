"""Micro-batch jobs with their own versioned state, run by Structured Streaming.

Structured Streaming supplies the source offsets, the checkpoint and the
micro-batch loop; ``foreachBatch`` hands each micro-batch to a function that
uses ordinary DataFrame operations.  The function keeps what later batches
need in state tables, one version per batch id, and writes its output rows
per batch id with overwrite.  A batch that is replayed after a failure reads
the same state version and rewrites the same output folder, so the output
neither loses nor repeats rows.

Folders under a job's root:

* ``checkpoint``: Structured Streaming's offsets and commits;
* ``state/<name>/batch=<id>``: state after batch ``id``;
* ``out/<name>/batch=<id>``: rows emitted by batch ``id`` (``batch=final``
  for the end-of-input flush).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.session import run_folder

FINAL = "final"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def _batch_name(batch_id) -> str:
    return f"batch={batch_id:010d}" if isinstance(batch_id, int) else f"batch={batch_id}"


class MicroBatchJob:
    """Versioned state and per-batch outputs for one streaming job."""

    def __init__(self, spark: SparkSession, name: str, root: str | None = None):
        self.spark = spark
        self.root = root or run_folder(spark, name)
        self.checkpoint = f"{self.root}/checkpoint"
        self._written: dict[str, list[int]] = {}

    # -- state ----------------------------------------------------------------
    def state(self, name: str, batch_id: int) -> DataFrame | None:
        """The latest committed state version written before ``batch_id``."""
        fs, p = _fs(self.spark, f"{self.root}/state/{name}")
        if not fs.exists(p):
            return None
        found = []
        for status in fs.listStatus(p):
            n = status.getPath().getName()
            if n.startswith("batch=") and n[6:].isdigit() and int(n[6:]) < batch_id:
                if fs.exists(self.spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                    found.append(int(n[6:]))
        if not found:
            return None
        return self.spark.read.parquet(f"{self.root}/state/{name}/{_batch_name(max(found))}")

    def latest_state(self, name: str) -> DataFrame | None:
        return self.state(name, 2**62)

    def put_state(self, name: str, batch_id: int, df: DataFrame) -> DataFrame:
        """Write the state after ``batch_id``; older versions this job wrote are removed.

        The version before ``batch_id`` is kept, since a replay of the batch
        reads it; versions from earlier runs of the job are left alone.
        """
        path = f"{self.root}/state/{name}/{_batch_name(batch_id)}"
        df.write.mode("overwrite").parquet(path)
        written = self._written.setdefault(name, [])
        for old in [b for b in written if b < batch_id - 1]:
            fs, p = _fs(self.spark, f"{self.root}/state/{name}/{_batch_name(old)}")
            fs.delete(p, True)
            written.remove(old)
        if batch_id not in written:
            written.append(batch_id)
        return self.spark.read.parquet(path)

    def append_state(self, name: str, batch_id: int, df: DataFrame) -> DataFrame:
        """Add one batch's rows to an append-only state (one folder per batch); returns them."""
        path = f"{self.root}/deltas/{name}/{_batch_name(batch_id)}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def all_state(self, name: str, batch_id: int, schema: str) -> DataFrame:
        """Every row appended by committed batches before ``batch_id``."""
        base = f"{self.root}/deltas/{name}"
        fs, p = _fs(self.spark, base)
        paths = []
        if fs.exists(p):
            for status in fs.listStatus(p):
                n = status.getPath().getName()
                if n.startswith("batch=") and n[6:].isdigit() and int(n[6:]) < batch_id and fs.exists(
                        self.spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                    paths.append(f"{base}/{n}")
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    # -- output ---------------------------------------------------------------
    def emit(self, name: str, batch_id, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/out/{name}/{_batch_name(batch_id)}")

    def output(self, name: str, schema: str | None = None) -> DataFrame:
        path = f"{self.root}/out/{name}"
        if not exists(self.spark, path):
            if schema is None:
                raise FileNotFoundError(path)
            return self.spark.createDataFrame([], schema)
        return self.spark.read.option("basePath", path).parquet(path).drop("batch")

    def output_with_batch(self, name: str) -> DataFrame:
        path = f"{self.root}/out/{name}"
        return (self.spark.read.option("basePath", path).parquet(path)
                .withColumn("batch", F.col("batch").cast("string")))

    # -- running ----------------------------------------------------------------
    def run(self, stream: DataFrame, process: Callable[[DataFrame, int], None],
            trigger: dict | None = None) -> StreamingQuery:
        """Run ``process`` over every micro-batch until the input is exhausted."""
        trigger = trigger or {"availableNow": True}
        query = (stream.writeStream
                 .option("checkpointLocation", self.checkpoint)
                 .foreachBatch(process).trigger(**trigger).start())
        if "availableNow" in trigger:
            query.awaitTermination()
        else:
            query.processAllAvailable()
            query.stop()
        return query
