"""Regular time series from irregular sensor readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.time import window_start_ms
from tidepool.plans.dedupe import one_per_key
from tidepool.plans.snapshot import written_once
from tidepool.sources.tables import read_table

MINUTE_MS = 60_000
DAY_MS = 86_400_000


def minute_series(readings: DataFrame) -> DataFrame:
    """One row per sensor and minute, from its first minute on, for minutes in which any sensor reports.

    Readings are first reduced to one row per sensor and minute.  The grid is built
    day by day: a sensor meets the list of a day's minutes, never all minutes at
    once.  ``last_vc`` is carried over minutes without a level.
    """
    level = F.col("vc").isNotNull()
    minutes = written_once(
        one_per_key(readings, "seq", ["id", "vc", "ts_ms"])
        .groupBy("id", window_start_ms("ts_ms", MINUTE_MS).alias("minute_start_ms")).agg(
            F.count("vc").alias("readings"), F.min("vc").alias("min_vc"), F.max("vc").alias("max_vc"),
            F.avg("vc").alias("avg_vc"),
            F.max_by(F.when(level, F.col("vc")), F.when(level, F.struct("ts_ms", "seq"))).alias("latest")),
        "sensor-minutes")
    day = F.floor(F.col("minute_start_ms") / DAY_MS)
    days = minutes.groupBy(day.alias("day")).agg(F.collect_set("minute_start_ms").alias("minutes"))
    last = minutes.agg(F.max(day)).first()[0]
    sensors = minutes.groupBy("id").agg(F.min("minute_start_ms").alias("first"))
    grid = (sensors.withColumn("day", F.explode(F.sequence(F.floor(F.col("first") / DAY_MS), F.lit(last).cast("long"))))
            .join(days, "day").select("id", "first", F.explode("minutes").alias("minute_start_ms"))
            .filter("minute_start_ms >= first").drop("first"))
    so_far = Window.partitionBy("id").orderBy("minute_start_ms")
    return grid.join(minutes, ["id", "minute_start_ms"], "left").select(
        "id", "minute_start_ms", F.coalesce("readings", F.lit(0)).cast("long").alias("readings"), "min_vc", "max_vc",
        "avg_vc", F.last("latest", ignorenulls=True).over(so_far).alias("last_vc"))


def sensor_minute_series(spark: SparkSession, folder: str) -> DataFrame:
    return minute_series(read_table(spark, folder, "sensor_readings"))


MINUTE_SERIES_SQL = """
WITH r AS (SELECT DISTINCT seq, id, vc, ts_ms, ts_ms - ts_ms % 60000 AS m FROM sensor_readings),
     g AS (SELECT i.id, t.m FROM (SELECT id, min(m) AS first FROM r GROUP BY id) i
           JOIN (SELECT DISTINCT m FROM r) t ON t.m >= i.first),
     a AS (SELECT id, m, count(vc) AS n, min(vc) AS lo, max(vc) AS hi, avg(vc) AS mean,
             arg_max(vc, (ts_ms, seq)) FILTER (WHERE vc IS NOT NULL) AS latest FROM r GROUP BY id, m)
SELECT g.id, g.m, coalesce(n, 0), lo, hi, mean,
  last_value(latest IGNORE NULLS) OVER (PARTITION BY g.id ORDER BY g.m)
FROM g LEFT JOIN a ON a.id = g.id AND a.m = g.m"""
