"""Window and interval joins of orders with their detail lines.

Inputs: ``order_info(order_id, ts_ms)`` and
``order_detail(detail_id, sku_name, order_id, ts_ms)``; rows equal in
``order_id`` (orders) or ``detail_id`` (details) are copies.

Both joins put time into the equi-join key, so a hot order id is split by
time and each (order, time bucket) pair is its own join group:

* window join: key (order_id, window start);
* interval join: the detail side is bucketed by ``floor(ts / width)``, where
  ``width`` is the interval's span, and each order is repeated into the at
  most two buckets its open interval touches; the exact bounds are then a
  residual filter.  Each pair is found exactly once, because a detail has one
  bucket and an order's buckets are distinct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.time import window_start_ms
from tidepool.plans.dedupe import one_per_key
from tidepool.sources.tables import read_table

WINDOW_MS = 10_000
LOWER_MS = -2_000
UPPER_MS = 3_000


def _orders(order_info: DataFrame) -> DataFrame:
    return one_per_key(order_info, "order_id", ["ts_ms"]).select(
        "order_id", F.col("ts_ms").alias("order_ts_ms"))


def _details(order_detail: DataFrame) -> DataFrame:
    return one_per_key(order_detail.where(F.col("order_id").isNotNull()), "detail_id",
                       ["sku_name", "order_id", "ts_ms"]).select(
        "detail_id", "sku_name", "order_id", F.col("ts_ms").alias("detail_ts_ms"))


def window_join(order_info: DataFrame, order_detail: DataFrame,
                size_ms: int = WINDOW_MS) -> DataFrame:
    """All (order, detail) pairs with equal order_id in the same tumbling window."""
    o = _orders(order_info).withColumn("window_start_ms", window_start_ms("order_ts_ms", size_ms))
    d = _details(order_detail).withColumn("window_start_ms",
                                          window_start_ms("detail_ts_ms", size_ms))
    return o.join(d, ["order_id", "window_start_ms"]).select(
        "order_id", "detail_id", "sku_name", "order_ts_ms", "detail_ts_ms", "window_start_ms")


def interval_join(order_info: DataFrame, order_detail: DataFrame,
                  lower_ms: int = LOWER_MS, upper_ms: int = UPPER_MS,
                  inclusive: bool = False) -> DataFrame:
    """Pairs with ``order.ts + lower < detail.ts < order.ts + upper`` (bounds optional)."""
    width = max(1, upper_ms - lower_ms)
    o = _orders(order_info)
    lo = F.col("order_ts_ms") + F.lit(lower_ms)
    hi = F.col("order_ts_ms") + F.lit(upper_ms)
    first = F.floor(lo / F.lit(width)).cast("bigint")
    last = F.floor(hi / F.lit(width)).cast("bigint")
    o = o.withColumn("_bucket", F.explode(F.sequence(first, last)))
    d = _details(order_detail).withColumn(
        "_bucket", F.floor(F.col("detail_ts_ms") / F.lit(width)).cast("bigint"))
    t = F.col("detail_ts_ms")
    cond = (t >= lo) & (t <= hi) if inclusive else (t > lo) & (t < hi)
    return (o.join(d, ["order_id", "_bucket"]).where(cond)
            .select("order_id", "detail_id", "sku_name", "order_ts_ms", "detail_ts_ms"))


def basket_summary(pairs: DataFrame) -> DataFrame:
    """Per order: joined lines and distinct non-null product names."""
    return pairs.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"),
                                         F.count_distinct("sku_name").alias("skus"))


def order_window_join(spark: SparkSession, folder: str) -> DataFrame:
    return window_join(read_table(spark, folder, "order_info"),
                       read_table(spark, folder, "order_detail"))


def order_interval_join(spark: SparkSession, folder: str) -> DataFrame:
    return interval_join(read_table(spark, folder, "order_info"),
                         read_table(spark, folder, "order_detail"))


def order_basket_summary(spark: SparkSession, folder: str) -> DataFrame:
    return basket_summary(order_interval_join(spark, folder))


_OD = """WITH o AS (SELECT DISTINCT order_id, ts_ms FROM order_info),
d AS (SELECT DISTINCT detail_id, sku_name, order_id, ts_ms FROM order_detail) """

WINDOW_JOIN_SQL = _OD + """
SELECT o.order_id, d.detail_id, d.sku_name, o.ts_ms AS order_ts_ms, d.ts_ms AS detail_ts_ms,
       CAST(floor(o.ts_ms / 10000) AS BIGINT) * 10000 AS window_start_ms
FROM o JOIN d ON o.order_id = d.order_id
 AND floor(o.ts_ms / 10000) = floor(d.ts_ms / 10000)"""

INTERVAL_JOIN_SQL = _OD + """
SELECT o.order_id, d.detail_id, d.sku_name, o.ts_ms AS order_ts_ms, d.ts_ms AS detail_ts_ms
FROM o JOIN d ON o.order_id = d.order_id
 AND d.ts_ms > o.ts_ms - 2000 AND d.ts_ms < o.ts_ms + 3000"""

BASKET_SQL = _OD + """
SELECT o.order_id, count(*) AS lines, count(DISTINCT d.sku_name) AS skus
FROM o JOIN d ON o.order_id = d.order_id
 AND d.ts_ms > o.ts_ms - 2000 AND d.ts_ms < o.ts_ms + 3000
GROUP BY o.order_id"""
