"""Parsing raw comma-delimited feed lines into typed rows.

One job parses all six record layouts at once: the line is split on commas,
each field trimmed of characters up to U+0020, and the fields are picked by
position for the row's topic.  Lines that do not parse keep their seq and
topic and get a reason; they go to a quarantine table instead of failing the
job.  Everything is a narrow projection, so parsing scales with the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.text import jvm_trim
from tidepool.session import run_folder
from tidepool.sources.tables import read_table

# Field positions per topic; "ts" is the event time in epoch milliseconds.
LAYOUTS: dict[str, dict[str, int]] = {
    "clicks": {"user": 0, "url": 1, "ts": 3},
    "sensors": {"sensor_id": 0, "vc": 1, "ts": 2},
    "app": {"order_id": 0, "event_type": 1, "ts": 2},
    "third_party": {"order_id": 0, "event_type": 1, "provider": 2, "ts": 3},
    "order_info": {"order_id": 0, "ts": 1},
    "order_detail": {"detail_id": 0, "sku_name": 1, "order_id": 2, "ts": 3},
}

TEXT_FIELDS = ["user", "url", "sensor_id", "order_id", "event_type", "provider",
               "detail_id", "sku_name"]
OUTPUT = ["seq", "topic", "user", "url", "sensor_id", "vc", "order_id", "event_type",
          "provider", "detail_id", "sku_name", "ts_ms"]

_INTEGER = r"^[+-]?[0-9]+$"


def _pick(fields: Column, name: str) -> Column:
    """The field ``name`` for the row's layout, or null where the layout lacks it."""
    expr = None
    for topic, layout in LAYOUTS.items():
        if name in layout:
            value = F.get(fields, layout[name])
            cond = F.col("topic") == topic
            expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr if expr is not None else F.lit(None).cast("string")


def _needed() -> Column:
    expr = None
    for topic, layout in LAYOUTS.items():
        cond = F.col("topic") == topic
        n = max(layout.values()) + 1
        expr = F.when(cond, n) if expr is None else expr.when(cond, n)
    return expr


def _as_integer(text: Column, kind: str) -> Column:
    """Base-10 integer of the given width, or null when the text is not one."""
    return F.when(text.rlike(_INTEGER), text.try_cast(kind))


def parse_feed(feed: DataFrame, topics: list[str] | None = None) -> DataFrame:
    """Typed rows for the known layouts, with ``reason`` null when the line parsed."""
    topics = topics or list(LAYOUTS)
    rows = feed.where(F.col("topic").isin(topics))
    fields = F.transform(F.split(F.col("line"), ",", -1), jvm_trim)
    parsed = rows.select("seq", "topic", "line", fields.alias("_f"))
    ts_text = _pick(F.col("_f"), "ts")
    vc_text = _pick(F.col("_f"), "vc")
    out = parsed.select(
        "seq", "topic", "line",
        *[_pick(F.col("_f"), name).alias(name) for name in TEXT_FIELDS],
        vc_text.alias("_vc"), ts_text.alias("_ts"),
        F.size("_f").alias("_n"), _needed().alias("_need"))
    out = out.withColumn("vc", _as_integer(F.col("_vc"), "int")) \
             .withColumn("ts_ms", _as_integer(F.col("_ts"), "bigint"))
    reason = (F.when(F.col("_n") < F.col("_need"), "too few fields")
              .when(F.col("ts_ms").isNull(), "ts is not a 64-bit integer")
              .when((F.col("topic") == "sensors") & F.col("vc").isNull(),
                    "vc is not a 32-bit integer"))
    return out.withColumn("reason", reason).select(*OUTPUT, "line", "reason")


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*OUTPUT)


def write_ingest(feed: DataFrame, path: str) -> tuple[str, str]:
    """Write one typed table per topic and a quarantine table; returns both paths.

    The parse runs once: the parsed rows are written with the reason column,
    partitioned by topic, and the two outputs are read back from that write.
    """
    parsed = parse_feed(feed)
    staged = f"{path}/_parsed"
    parsed.write.mode("error").partitionBy("topic").parquet(staged)
    back = feed.sparkSession.read.parquet(staged)
    typed, quarantine = f"{path}/typed", f"{path}/quarantine"
    accepted(back).write.mode("error").partitionBy("topic").parquet(typed)
    back.where(F.col("reason").isNotNull()).select("seq", "topic", "line", "reason") \
        .write.mode("error").parquet(quarantine)
    return typed, quarantine


TYPED_SCHEMA = ("seq bigint, user string, url string, sensor_id string, vc int, "
                "order_id string, event_type string, provider string, detail_id string, "
                "sku_name string, ts_ms bigint, topic string")


def feed_line_ingest(spark: SparkSession, folder: str) -> DataFrame:
    typed, _ = write_ingest(read_table(spark, folder, "feed_lines"),
                            run_folder(spark, "feed_line_ingest"))
    return spark.read.schema(TYPED_SCHEMA).parquet(typed).select(*OUTPUT)


FEED_INGEST_SQL = r"""
WITH f AS (
  SELECT seq, topic,
         list_transform(string_split(line, ','),
                        lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS f
  FROM feed_lines
  WHERE topic IN ('clicks','sensors','app','third_party','order_info','order_detail')),
p AS (
  SELECT seq, topic, len(f) AS n,
    CASE topic WHEN 'clicks' THEN 4 WHEN 'sensors' THEN 3 WHEN 'app' THEN 3
               WHEN 'third_party' THEN 4 WHEN 'order_info' THEN 2 ELSE 4 END AS need,
    CASE WHEN topic = 'clicks' THEN f[1] END AS "user",
    CASE WHEN topic = 'clicks' THEN f[2] END AS url,
    CASE WHEN topic = 'sensors' THEN f[1] END AS sensor_id,
    CASE WHEN topic = 'sensors' THEN f[2] END AS vc_t,
    CASE WHEN topic IN ('app','third_party','order_info') THEN f[1]
         WHEN topic = 'order_detail' THEN f[3] END AS order_id,
    CASE WHEN topic IN ('app','third_party') THEN f[2] END AS event_type,
    CASE WHEN topic = 'third_party' THEN f[3] END AS provider,
    CASE WHEN topic = 'order_detail' THEN f[1] END AS detail_id,
    CASE WHEN topic = 'order_detail' THEN f[2] END AS sku_name,
    CASE topic WHEN 'clicks' THEN f[4] WHEN 'sensors' THEN f[3] WHEN 'app' THEN f[3]
               WHEN 'third_party' THEN f[4] WHEN 'order_info' THEN f[2] ELSE f[4] END AS ts_t
  FROM f),
q AS (
  SELECT *,
    CASE WHEN regexp_full_match(vc_t, '[+-]?[0-9]+') THEN TRY_CAST(vc_t AS INTEGER) END AS vc,
    CASE WHEN regexp_full_match(ts_t, '[+-]?[0-9]+') THEN TRY_CAST(ts_t AS BIGINT) END AS ts_ms
  FROM p)
SELECT seq, topic, "user", url, sensor_id, vc, order_id, event_type, provider, detail_id,
       sku_name, ts_ms
FROM q WHERE n >= need AND ts_ms IS NOT NULL AND (topic <> 'sensors' OR vc IS NOT NULL)"""
