"""Wild sensor readings, judged against what is usual for their own sensor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.plans.dedupe import one_per_key
from tidepool.plans.snapshot import write_snapshot, written_once
from tidepool.session import run_folder
from tidepool.sources.tables import read_table

#: A level further from its sensor's median than so many times the usual distance is wild.
FACTOR = 10


def _middle(levels: DataFrame, value: str, name: str) -> DataFrame:
    """Per ``id`` the lower median of ``value``, of which each row stands for ``n``.

    Rows are counts of equal levels, so a busy sensor sorts its different levels only.
    """
    levels = levels.groupBy("id", value).agg(F.sum("n").alias("n"))
    sensor = Window.partitionBy("id")
    return (levels.withColumn("up_to", F.sum("n").over(sensor.orderBy(value)))
            .withColumn("all", F.sum("n").over(sensor))
            .filter("2 * up_to >= all and 2 * (up_to - n) < all").select("id", F.col(value).alias(name)))


def judged_readings(readings: DataFrame, factor: int = FACTOR) -> DataFrame:
    """Every reading once, with its sensor's ``median`` and ``spread`` and whether it is ``wild``.

    The spread is the median distance from the median.  Null levels are never wild.
    """
    readings = one_per_key(readings)
    levels = written_once(readings.filter("vc is not null").groupBy("id", "vc").agg(F.count(F.lit(1)).alias("n")),
                          "sensor-levels")
    distance = F.abs(F.col("vc").cast("long") - F.col("median"))
    medians = _middle(levels, "vc", "median")
    same = F.col("id").eqNullSafe(F.col("sensor"))
    with_median = levels.join(medians.withColumnRenamed("id", "sensor"), same).withColumn("distance", distance)
    spreads = _middle(with_median, "distance", "spread").withColumnRenamed("id", "of")
    usual = medians.withColumnRenamed("id", "sensor").join(spreads, F.col("sensor").eqNullSafe(F.col("of"))).drop("of")
    return readings.join(usual, same, "left").drop("sensor").withColumn(
        "wild", F.coalesce(distance > factor * F.col("spread"), F.lit(False)))


def sensor_outlier_readings(spark: SparkSession, folder: str, cleaned: str | None = None) -> DataFrame:
    """The wild readings; all others are written as a new version of the table at ``cleaned``."""
    readings = read_table(spark, folder, "sensor_readings")
    judged = written_once(judged_readings(readings), "judged-readings")
    write_snapshot(judged.filter("not wild").select(readings.columns), cleaned or run_folder(spark, "clean-readings"))
    return judged.filter("wild").select("seq", "id", "vc", "median", "spread")


OUTLIERS_SQL = """
WITH r AS (SELECT DISTINCT seq, id, vc FROM sensor_readings WHERE vc IS NOT NULL),
     m AS (SELECT *, list_sort(list(vc) OVER (PARTITION BY id)) AS l FROM r),
     d AS (SELECT seq, id, vc, l[(len(l) + 1) // 2] AS median FROM m),
     s AS (SELECT *, list_sort(list(abs(vc::BIGINT - median)) OVER (PARTITION BY id)) AS l FROM d)
SELECT seq, id, vc, median, l[(len(l) + 1) // 2] AS spread FROM s
WHERE abs(vc::BIGINT - median) > 10 * l[(len(l) + 1) // 2]"""
