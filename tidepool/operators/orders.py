"""The life of each order, put together from all tables that mention it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sources.tables import read_table

#: Column of the timeline, table and event type that it comes from.
MOMENTS = (("created_ms", "app", "create"), ("paid_ms", "app", "pay"), ("confirmed_ms", "provider", "pay"),
           ("cancelled_ms", "app", "cancel"), ("refunded_ms", "provider", "refund"))


def timelines(orders: DataFrame, lines: DataFrame, app: DataFrame, provider: DataFrame) -> DataFrame:
    """One row per order named anywhere: when each thing first happened, and its number of lines.

    The tables are stacked and aggregated once, which a hot order survives, as its
    rows are combined before the shuffle.  Redelivered copies change no minimum;
    order lines are counted by their id.
    """
    stacked = (orders.select("order_id", F.lit("order").alias("kind"), "ts_ms")
               .unionByName(app.select("order_id", F.concat(F.lit("app "), "event_type").alias("kind"), "ts_ms"))
               .unionByName(provider.select("order_id", F.concat(F.lit("provider "), "event_type").alias("kind"), "ts_ms")))
    events = stacked.groupBy("order_id").agg(
        F.min(F.when(F.col("kind") == "order", F.col("ts_ms"))).alias("ordered_ms"),
        *[F.min(F.when(F.col("kind") == f"{side} {what}", F.col("ts_ms"))).alias(name)
          for name, side, what in MOMENTS], F.lit(0).cast("long").alias("lines"))
    counted = lines.select("order_id", "detail_id").distinct().groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"))
    times = ["ordered_ms", *[m[0] for m in MOMENTS]]
    return events.unionByName(counted, allowMissingColumns=True).groupBy("order_id").agg(
        *[F.min(c).alias(c) for c in times], F.sum("lines").alias("lines"))


def order_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return timelines(*(read_table(spark, folder, t) for t in (
        "order_info", "order_detail", "app_events", "third_party_events")))


TIMELINE_SQL = """
WITH ids AS (SELECT order_id FROM order_info UNION SELECT order_id FROM order_detail
             UNION SELECT order_id FROM app_events UNION SELECT order_id FROM third_party_events),
     a AS (SELECT order_id, min(ts_ms) FILTER (WHERE event_type = 'create') AS created,
             min(ts_ms) FILTER (WHERE event_type = 'pay') AS paid, min(ts_ms) FILTER (WHERE event_type = 'cancel') AS cancelled
           FROM app_events GROUP BY order_id),
     t AS (SELECT order_id, min(ts_ms) FILTER (WHERE event_type = 'pay') AS confirmed,
             min(ts_ms) FILTER (WHERE event_type = 'refund') AS refunded FROM third_party_events GROUP BY order_id),
     o AS (SELECT order_id, min(ts_ms) AS ordered FROM order_info GROUP BY order_id),
     d AS (SELECT order_id, count(DISTINCT detail_id) AS lines FROM order_detail GROUP BY order_id)
SELECT order_id, ordered, created, paid, confirmed, cancelled, refunded, coalesce(lines, 0)
FROM ids LEFT JOIN o USING (order_id) LEFT JOIN a USING (order_id) LEFT JOIN t USING (order_id) LEFT JOIN d USING (order_id)"""
