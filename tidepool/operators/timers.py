"""Processing-time timers per user.

Each visit with a user sets a timer for that user at ``ingest_time + 5 s``;
timers of one user at the same instant fire once.  In batch the firings are
the distinct (user, fire time) pairs: a hash aggregate, no per-row state.
The visits themselves pass through unchanged as the main output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import run_folder
from tidepool.sources.tables import read_table


def timer_firings(visits: DataFrame, delay: str = "5 seconds") -> DataFrame:
    return (visits.where(F.col("user").isNotNull())
            .select("user", (F.col("ingest_time") + F.expr(f"INTERVAL {delay}")).alias("fire_time"))
            .distinct())


def pass_on_with_timers(visits: DataFrame, output: str, delay: str = "5 seconds") -> DataFrame:
    """Write every visit unchanged to ``output``, a new folder, and return the timers they fire."""
    visits.write.parquet(output)
    return timer_firings(visits.sparkSession.read.schema(visits.schema).parquet(output), delay)


def processing_time_timers(spark: SparkSession, folder: str) -> DataFrame:
    return pass_on_with_timers(read_table(spark, folder, "visits"), run_folder(spark, "visits-passed-on"))


TIMERS_SQL = """
SELECT DISTINCT "user", ingest_time + INTERVAL 5 SECOND AS fire_time
FROM visits WHERE "user" IS NOT NULL"""
