"""Removing redelivered copies from the click table.

Copies share seq and are equal in every column, so one row per seq is a hash
aggregate on seq; the cleaned rows are written as a new snapshot version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.plans.dedupe import one_per_key
from tidepool.plans.snapshot import read_current, write_snapshot
from tidepool.session import run_folder
from tidepool.sources.tables import read_table

VISIT_COLUMNS = ["seq", "user", "url", "ts_ms", "ingest_time"]


def dedupe_visits(visits: DataFrame) -> DataFrame:
    return one_per_key(visits, "seq", VISIT_COLUMNS[1:]).select(*VISIT_COLUMNS)


def visits_dedupe_redelivered(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "visits_clean")
    write_snapshot(dedupe_visits(read_table(spark, folder, "visits")), root)
    return read_current(spark, root)


DEDUPE_SQL = "SELECT DISTINCT seq, \"user\", url, ts_ms, ingest_time FROM visits"
