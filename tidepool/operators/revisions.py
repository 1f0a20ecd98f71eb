"""An hourly traffic table that is kept current as batches of visits arrive.

Late visits change hours long past.  Each batch therefore adds one revision for
every hour that it brings visits for, and the hour's latest revision is its count.
A batch is counted on top of the saved revisions of earlier batches, never of its
own or later ones, so that running it again writes the same rows in the same place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.time import window_start_ms
from tidepool.session import run_folder
from tidepool.sources.tables import read_table

HOUR_MS = 3_600_000
REVISIONS = "hour_start_ms long, added long, views long, visitors long, batch_start_ms long"
VISITORS = "hour_start_ms long, user string, batch_start_ms long"


class HourlyTraffic:
    """Two tables under ``root``, one folder per batch: revisions, and each hour's visitors when first seen."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or run_folder(spark, "hourly-traffic")

    def _saved(self, name: str, schema: str, before: int | None) -> DataFrame:
        """The rows of all batches, or of those ``before`` a time."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        if not path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path):
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
        return rows if before is None else rows.where(F.col("batch_start_ms") < before)

    def _save(self, rows: DataFrame, name: str) -> None:
        (rows.repartition("batch_start_ms").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_start_ms").parquet(f"{self.root}/{name}"))

    def update(self, visits: DataFrame, first_ms: int, end_ms: int) -> None:
        """Count the hourly batches from ``first_ms`` to before ``end_ms``, in one pass over their visits."""
        arrived = F.col("ingest_time")
        rows = (visits.where((arrived >= F.timestamp_millis(F.lit(first_ms))) & (arrived < F.timestamp_millis(F.lit(end_ms))))
                .select("seq", "user", window_start_ms("ts_ms", HOUR_MS).alias("hour_start_ms"),
                        window_start_ms(F.unix_millis(arrived), HOUR_MS).alias("batch_start_ms"))
                .dropDuplicates(["seq"]))
        known = self._saved("visitors", VISITORS, first_ms).select("hour_start_ms", "user")
        self._save(rows.where("user is not null").groupBy("hour_start_ms", "user").agg(
            F.min("batch_start_ms").alias("batch_start_ms")).join(known, ["hour_start_ms", "user"], "left_anti"),
            "visitors")
        new = self._saved("visitors", VISITORS, end_ms).where(F.col("batch_start_ms") >= first_ms).groupBy(
            "hour_start_ms", "batch_start_ms").agg(F.count(F.lit(1)).alias("new_visitors"))
        before = self._saved("revisions", REVISIONS, first_ms).groupBy("hour_start_ms").agg(
            F.max("views").alias("views_before"), F.max("visitors").alias("visitors_before"))
        # One row for each hour and batch: few, whatever the number of visits.
        so_far = Window.partitionBy("hour_start_ms").orderBy("batch_start_ms")
        total = lambda count, earlier: (F.sum(F.coalesce(count, F.lit(0))).over(so_far)
                                        + F.coalesce(earlier, F.lit(0)))
        self._save(rows.groupBy("hour_start_ms", "batch_start_ms").agg(F.count(F.lit(1)).alias("added"))
                   .join(new, ["hour_start_ms", "batch_start_ms"], "left").join(before, "hour_start_ms", "left")
                   .select("hour_start_ms", "added", total("added", "views_before").alias("views"),
                           total("new_visitors", "visitors_before").alias("visitors"), "batch_start_ms"), "revisions")

    def revisions(self) -> DataFrame:
        """All revisions of all hours."""
        return self._saved("revisions", REVISIONS, None).select(
            "hour_start_ms", "batch_start_ms", "added", "views", "visitors")


def hourly_traffic_revisions(spark: SparkSession, folder: str, hours_at_once: int = 12) -> DataFrame:
    """Every revision of the hourly traffic, from all visits in the order of their batches."""
    visits = read_table(spark, folder, "visits")
    hour = window_start_ms(F.unix_millis("ingest_time"), HOUR_MS)
    first, last = visits.agg(F.min(hour), F.max(hour)).first()
    traffic = HourlyTraffic(spark)
    if first is not None:
        for start in range(first, last + 1, hours_at_once * HOUR_MS):
            traffic.update(visits, start, start + hours_at_once * HOUR_MS)
    return traffic.revisions()


REVISIONS_SQL = """
WITH v AS (SELECT DISTINCT seq, "user", ts_ms // 3600000 * 3600000 AS hour,
                  epoch_ms(ingest_time) // 3600000 * 3600000 AS batch FROM visits),
     r AS (SELECT hour, batch, count(*) AS added FROM v GROUP BY ALL)
SELECT r.hour, r.batch, added, count(*) AS views, count(DISTINCT "user") AS visitors
FROM r JOIN v ON v.hour = r.hour AND v.batch <= r.batch GROUP BY ALL"""
