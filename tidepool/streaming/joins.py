"""Interval join of the order and order-detail streams.

Spark's stream-stream join keeps both sides in its state store and emits each
pair once, when its second row arrives.  Copies are removed per side with
streaming deduplication.  Without a watermark no row is dropped for
lateness and the state grows with the input; ``state_horizon`` sets an event
time watermark on both sides, which bounds the state and drops rows later
than that horizon.  The sink is Spark's file sink, whose commit log makes a
restarted query neither lose nor repeat pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.joins import LOWER_MS, UPPER_MS
from tidepool.session import run_folder
from tidepool.sources.tables import read_table_stream

PAIR_COLUMNS = ["order_id", "detail_id", "sku_name", "order_ts_ms", "detail_ts_ms"]


def interval_join_stream(orders: DataFrame, details: DataFrame, lower_ms: int = LOWER_MS,
                         upper_ms: int = UPPER_MS, state_horizon: str | None = None) -> DataFrame:
    o = orders.select("order_id", F.col("ts_ms").alias("order_ts_ms"))
    d = details.where(F.col("order_id").isNotNull()).select(
        "detail_id", "sku_name", F.col("order_id").alias("d_order_id"),
        F.col("ts_ms").alias("detail_ts_ms"))
    if state_horizon:
        o = o.withColumn("_ot", F.timestamp_millis("order_ts_ms")).withWatermark("_ot", state_horizon)
        d = d.withColumn("_dt", F.timestamp_millis("detail_ts_ms")).withWatermark("_dt", state_horizon)
    o = o.dropDuplicates(["order_id"])
    d = d.dropDuplicates(["detail_id"])
    cond = ((o.order_id == d.d_order_id)
            & (d.detail_ts_ms > o.order_ts_ms + F.lit(lower_ms))
            & (d.detail_ts_ms < o.order_ts_ms + F.lit(upper_ms)))
    if state_horizon:
        cond = cond & (d._dt > o._ot + F.expr(f"INTERVAL {lower_ms} MILLISECONDS")) \
            & (d._dt < o._ot + F.expr(f"INTERVAL {upper_ms} MILLISECONDS"))
    return o.join(d, cond).select(*PAIR_COLUMNS)


def run_to_files(pairs: DataFrame, root: str) -> DataFrame:
    """Write the stream with the file sink until the input is exhausted; read it back."""
    spark = pairs.sparkSession
    query = (pairs.writeStream.format("parquet").option("path", f"{root}/out")
             .option("checkpointLocation", f"{root}/checkpoint")
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(f"{root}/out")


def order_interval_join_stream(spark: SparkSession, folder: str) -> DataFrame:
    pairs = interval_join_stream(read_table_stream(spark, folder, "order_info"),
                                 read_table_stream(spark, folder, "order_detail"))
    return run_to_files(pairs, run_folder(spark, "order_interval_join_stream"))
