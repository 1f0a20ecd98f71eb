"""Projections, filters, routing and unions of click and payment rows.

All of these are narrow transformations (no shuffle) apart from the one
dedupe per delivery and the explicit two-way partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.text import FIELD_LABELS
from tidepool.plans.dedupe import one_per_key
from tidepool.session import run_folder
from tidepool.sources.tables import read_table

HOT_USER = "kestrel"


def user_visits(visits: DataFrame, name: str = HOT_USER) -> DataFrame:
    """Visits whose user equals ``name`` exactly; the filter reaches the scan."""
    rows = visits.where(F.col("user") == F.lit(name))
    return one_per_key(rows, "seq", ["user", "url", "ts_ms"])


def field_lines(visits: DataFrame, name: str = HOT_USER) -> DataFrame:
    """Three labelled lines per visit of ``name``: user, url and event time."""
    rows = user_visits(visits, name)
    lines = F.array(
        F.concat(F.lit(FIELD_LABELS[0]), F.col("user")),
        F.concat(F.lit(FIELD_LABELS[1]), F.coalesce(F.col("url"), F.lit("null"))),
        F.concat(F.lit(FIELD_LABELS[2]), F.col("ts_ms").cast("string")))
    return rows.select("seq", F.posexplode(lines).alias("pos", "line")).select(
        "seq", F.col("pos").cast("int"), "line")


def route_user(visits: DataFrame, name: str = HOT_USER) -> DataFrame:
    """Tag each visit 'side' for ``name`` and 'main' for all others, nulls included."""
    rows = one_per_key(visits, "seq", ["user", "url", "ts_ms"])
    side = F.col("user").eqNullSafe(F.lit(name))
    return rows.withColumn("route", F.when(side, "side").otherwise("main"))


def write_routes(routed: DataFrame, path: str) -> tuple[str, str]:
    """Write each route as its own output folder; returns (main, side) paths."""
    routed.write.mode("error").partitionBy("route").parquet(path)
    return f"{path}/route=main", f"{path}/route=side"


def partition_by_user(visits: DataFrame, name: str = HOT_USER, columns: tuple[str, ...] = ("seq", "user")) -> DataFrame:
    """Two output partitions: visits of ``name`` in 0, all others in 1.

    Nearly all rows go to one task, so only ``columns`` and the target travel.
    """
    target = F.when(F.col("user").eqNullSafe(F.lit(name)), 0).otherwise(1)
    rows = one_per_key(visits, "seq", ["user"]).select(*columns, target.alias("_target"))
    return rows.repartitionById(2, "_target").select(*columns)


def with_partition_index(df: DataFrame) -> DataFrame:
    return df.select("seq", F.spark_partition_id().cast("int").alias("partition"))


def click_union(visits: DataFrame, feed_clicks: DataFrame) -> DataFrame:
    """Both click sources in one shape; copies are kept on purpose."""
    a = visits.select(F.lit("visits").alias("source"), "user", "url", "ts_ms")
    b = feed_clicks.select(F.lit("feed").alias("source"), "user", "url", "ts_ms")
    return a.unionByName(b)


def payment_union(app: DataFrame, third_party: DataFrame) -> DataFrame:
    """App and third-party payment events as one tagged shape, one row per seq and side."""
    a = one_per_key(app, "seq").select(
        F.lit("app").alias("side"), "seq", "order_id", "event_type",
        F.lit(None).cast("string").alias("provider"), "ts_ms")
    t = one_per_key(third_party, "seq").select(
        F.lit("third_party").alias("side"), "seq", "order_id", "event_type", "provider", "ts_ms")
    return a.unionByName(t)


def hot_user_visits(spark: SparkSession, folder: str) -> DataFrame:
    return user_visits(read_table(spark, folder, "visits"))


def user_field_lines(spark: SparkSession, folder: str) -> DataFrame:
    return field_lines(read_table(spark, folder, "visits"))


ROUTED_SCHEMA = "seq bigint, user string, url string, ts_ms bigint, route string"


def split_side_output(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the main and side outputs, then returns both read back, tagged."""
    out = run_folder(spark, "split_side_output")
    write_routes(route_user(read_table(spark, folder, "visits")), out)
    # Read with the schema: a route without rows has no folder to infer it from.
    return spark.read.schema(ROUTED_SCHEMA).parquet(out).select(
        "seq", "user", "url", "ts_ms", "route")


def custom_user_partitioning(spark: SparkSession, folder: str) -> DataFrame:
    return with_partition_index(partition_by_user(read_table(spark, folder, "visits"), columns=("seq",)))


def union_click_feeds(spark: SparkSession, folder: str) -> DataFrame:
    from tidepool.sources.feed import parse_feed
    parsed = parse_feed(read_table(spark, folder, "feed_lines"))
    clicks = parsed.where((F.col("topic") == "clicks") & F.col("reason").isNull())
    return click_union(read_table(spark, folder, "visits"), clicks)


def connect_payment_streams(spark: SparkSession, folder: str) -> DataFrame:
    return payment_union(read_table(spark, folder, "app_events"),
                         read_table(spark, folder, "third_party_events"))


HOT_USER_SQL = """
SELECT DISTINCT seq, "user", url, ts_ms FROM visits WHERE "user" = 'kestrel'"""

FIELD_LINES_SQL = """
WITH v AS (SELECT DISTINCT seq, "user", url, ts_ms FROM visits WHERE "user" = 'kestrel')
SELECT seq, 0 AS pos, 'user：' || "user" AS line FROM v
UNION ALL SELECT seq, 1, 'url：' || coalesce(url, 'null') FROM v
UNION ALL SELECT seq, 2, 'ts：' || CAST(ts_ms AS VARCHAR) FROM v"""

SPLIT_SQL = """
SELECT DISTINCT seq, "user", url, ts_ms,
       CASE WHEN "user" IS NOT DISTINCT FROM 'kestrel' THEN 'side' ELSE 'main' END AS route
FROM visits"""

USER_PARTITION_SQL = """
SELECT DISTINCT seq, CASE WHEN "user" = 'kestrel' THEN 0 ELSE 1 END AS partition FROM visits"""

CONNECT_PAYMENTS_SQL = """
SELECT DISTINCT 'app' AS side, seq, order_id, event_type, CAST(NULL AS VARCHAR) AS provider, ts_ms
FROM app_events
UNION ALL
SELECT DISTINCT 'third_party', seq, order_id, event_type, provider, ts_ms FROM third_party_events"""
