"""Products that are bought together, from order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.plans.snapshot import written_once
from tidepool.sources.tables import read_table

#: Products of one basket that meet in one join key; larger baskets are cut.
BLOCK = 512


def pairs_by_basket(kept: DataFrame, block: int = BLOCK) -> DataFrame:
    """``product_a, product_b`` once for every basket (``order_id, product``) that holds both.

    The products of a large basket are dealt to blocks, and every two blocks meet
    under a key of their own, so its pairs are counted by many tasks.
    """
    blocks = kept.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks"))
    items = kept.join(blocks, "order_id").withColumn("own", F.pmod(F.xxhash64("product"), "blocks")).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        "order_id", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "product")
    key = ["order_id", "low", "high"]
    return items.withColumnRenamed("product", "product_a").join(
        items.select(*key, F.col("own").alias("own_b"), F.col("product").alias("product_b")), key).filter(
        (F.col("product_a") < F.col("product_b")) & (F.least("own", "own_b") == F.col("low"))
        & (F.greatest("own", "own_b") == F.col("high"))).select("product_a", "product_b")


def frequent_pairs(lines: DataFrame, min_orders: int = 2, block: int = BLOCK) -> DataFrame:
    """Pairs of products found together in at least ``min_orders`` orders, with their lift.

    A product in fewer orders cannot be part of such a pair and is dropped first.
    The ``min_orders - 1`` largest baskets alone cannot make a pair frequent, so their
    own pairs, whose number grows with the square of their size, are never listed:
    each product knows which of them hold it, and pairs found elsewhere add those that
    hold both.
    """
    baskets = written_once(lines.filter("sku_name is not null").select("order_id", F.col("sku_name").alias("sku"))
                           .distinct(), "baskets")
    n = baskets.select("order_id").distinct().count()
    sizes = baskets.filter("order_id is not null").groupBy("order_id").count()
    largest = [r.order_id for r in sizes.orderBy(F.desc("count"), "order_id").limit(min_orders - 1).collect()]
    of_largest = F.col("order_id").isin(largest)
    # Numbers stand for the names until the pairs are counted.
    common = baskets.groupBy("sku").agg(
        F.count(F.lit(1)).alias("orders"), F.collect_set(F.when(of_largest, F.col("order_id"))).alias("largest"))
    common = written_once(common.filter(F.col("orders") >= min_orders).withColumn(
        "product", F.monotonically_increasing_id()), "common-products")
    kept = baskets.filter(~of_largest).join(common.select("sku", "product"), "sku").select("order_id", "product")
    pairs = pairs_by_basket(kept, block).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("elsewhere"))
    single = lambda side: common.select(
        F.col("product").alias(f"product_{side}"), F.struct("sku", "orders").alias(side),
        F.col("largest").alias(f"largest_{side}"))
    found = pairs.join(single("a"), "product_a").join(single("b"), "product_b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"),
        (F.col("elsewhere") + F.size(F.array_intersect("largest_a", "largest_b"))).alias("orders"))
    return found.filter(F.col("orders") >= min_orders).select(
        F.col("a.sku").alias("sku_a"), F.col("b.sku").alias("sku_b"), "orders", F.col("a.orders").alias("orders_a"),
        F.col("b.orders").alias("orders_b"),
        (F.col("orders") * F.lit(float(n)) / (F.col("a.orders") * F.col("b.orders"))).alias("lift"))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return frequent_pairs(read_table(spark, folder, "order_detail"))


TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, sku_name AS sku FROM order_detail WHERE sku_name IS NOT NULL),
     s AS (SELECT sku, count(*) AS n FROM b GROUP BY sku),
     p AS (SELECT x.sku AS sku_a, y.sku AS sku_b, count(*) AS orders
           FROM b x JOIN b y ON x.order_id = y.order_id AND x.sku < y.sku GROUP BY ALL HAVING count(*) >= 2)
SELECT sku_a, sku_b, orders, a.n, c.n, orders * (SELECT count(DISTINCT order_id) FROM b) / (a.n * c.n)
FROM p JOIN s a ON a.sku = sku_a JOIN s c ON c.sku = sku_b"""
