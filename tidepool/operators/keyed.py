"""Per-user aggregates over the click table.

Each job is one hash aggregate keyed by user with partial aggregation, so the
hot user costs one partial row per map task rather than a funnel of raw rows.
Copies of a delivery share ``seq``; counts use ``count(DISTINCT seq)`` and the
extremes are unaffected by copies because they are equal in every column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sources.tables import read_table


def _users(visits: DataFrame) -> DataFrame:
    return visits.where(F.col("user").isNotNull())


def visits_per_user(visits: DataFrame) -> DataFrame:
    """Distinct deliveries per non-null user."""
    return _users(visits).groupBy("user").agg(F.count_distinct("seq").alias("visits"))


def latest_ts_first_url(visits: DataFrame) -> DataFrame:
    """Greatest event time with the url of the user's first arrival (may never co-occur)."""
    return _users(visits).groupBy("user").agg(
        F.min_by("url", "seq").alias("url"), F.max("ts_ms").alias("ts_ms"))


def latest_visit(visits: DataFrame) -> DataFrame:
    """The whole visit with the greatest event time; the smallest seq wins a tie."""
    best = F.max_by(F.struct("seq", "url", "ts_ms"),
                    F.struct(F.col("ts_ms"), (-F.col("seq")).alias("neg_seq")))
    return (_users(visits).groupBy("user").agg(best.alias("v"))
            .select("user", "v.seq", "v.url", "v.ts_ms"))


def most_active(visits: DataFrame) -> DataFrame:
    """The user with the most deliveries; ties go to the greatest last seq."""
    per_user = _users(visits).groupBy("user").agg(
        F.count_distinct("seq").alias("visits"), F.max("seq").alias("last_seq"))
    return per_user.orderBy(F.desc("visits"), F.desc("last_seq")).limit(1).select("user", "visits")


def clicks_per_user(spark: SparkSession, folder: str) -> DataFrame:
    return visits_per_user(read_table(spark, folder, "visits"))


def latest_ts_with_first_fields(spark: SparkSession, folder: str) -> DataFrame:
    return latest_ts_first_url(read_table(spark, folder, "visits"))


def latest_visit_per_user(spark: SparkSession, folder: str) -> DataFrame:
    return latest_visit(read_table(spark, folder, "visits"))


def most_active_user(spark: SparkSession, folder: str) -> DataFrame:
    return most_active(read_table(spark, folder, "visits"))


CLICKS_PER_USER_SQL = """
SELECT "user", count(DISTINCT seq) AS visits FROM visits WHERE "user" IS NOT NULL GROUP BY 1"""

LATEST_TS_FIRST_URL_SQL = """
SELECT "user", arg_min_null(url, seq) AS url, max(ts_ms) AS ts_ms
FROM visits WHERE "user" IS NOT NULL GROUP BY 1"""

LATEST_VISIT_SQL = """
WITH r AS (SELECT DISTINCT "user", seq, url, ts_ms,
                  row_number() OVER (PARTITION BY "user" ORDER BY ts_ms DESC, seq) AS rn
           FROM (SELECT DISTINCT * FROM visits) WHERE "user" IS NOT NULL)
SELECT "user", seq, url, ts_ms FROM r WHERE rn = 1"""

MOST_ACTIVE_SQL = """
SELECT "user", count(DISTINCT seq) AS visits FROM visits WHERE "user" IS NOT NULL
GROUP BY 1 ORDER BY visits DESC, max(seq) DESC LIMIT 1"""
