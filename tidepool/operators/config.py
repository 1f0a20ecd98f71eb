"""As-of configuration: each feed row sees the latest setting that arrived before it.

Config rows (topic 'config') and data rows share one arrival order, ``seq``.
A data row's setting is the line of the config row with the greatest smaller
seq: an exclusive running "last value" over the whole feed.  It runs as a
``ChunkedScan`` without a key (last config inside the arrival chunk, else the
last config of earlier chunks), so neither the config history nor the feed
has to fit one task or be broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.plans.prefix import DEFAULT_ROWS_PER_CHUNK, ChunkedScan
from tidepool.sources.tables import read_table

CONFIG_TOPIC = "config"
CONFIG_ONE = "1"


def config_asof(feed: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """seq, topic and config_one for every data row of the feed."""
    scan = ChunkedScan(feed.select("seq", "topic", "line"), [], "seq", rows_per_chunk)
    setting = F.when(F.col("topic") == CONFIG_TOPIC, F.struct(F.col("seq"), F.col("line")))
    rows = scan.rows.withColumn("_last", F.max(setting).over(
        scan.running(Window.unboundedPreceding, -1)))
    rows = scan.carry(rows, [F.max(setting).alias("c")],
                      lambda by_key, earlier: [F.max("c").over(earlier).alias("_carry")],
                      from_source=True)
    current = F.greatest("_last", "_carry")
    return (rows.where(F.col("topic") != CONFIG_TOPIC)
            .select("seq", "topic",
                    F.coalesce(current["line"] == F.lit(CONFIG_ONE), F.lit(False)).alias("config_one")))


def config_mode_asof(spark: SparkSession, folder: str) -> DataFrame:
    return config_asof(read_table(spark, folder, "feed_lines"))


CONFIG_ASOF_SQL = """
WITH f AS (SELECT DISTINCT seq, topic, line FROM feed_lines),
c AS (SELECT seq, topic,
             max(CASE WHEN topic = 'config' THEN struct_pack(s := seq, l := line) END)
               OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last
      FROM f)
SELECT seq, topic, coalesce(last.l = '1', false) AS config_one FROM c WHERE topic <> 'config'"""
