"""Watermarks and late data over the click table, in arrival (seq) order.

The watermark a row meets is ``M - d``, where ``M`` is the greatest event time
among rows that arrived before it.  ``M`` is an exclusive prefix maximum over
the whole table; it runs as a ``ChunkedScan`` with no key (a maximum inside
each arrival chunk plus the maximum of all earlier chunks), so no task holds
the whole table.  A row is then on time, late but accepted within the allowed
lateness, or too late for its tumbling window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.time import window_start_ms
from tidepool.plans.prefix import DEFAULT_ROWS_PER_CHUNK, ChunkedScan
from tidepool.session import run_folder
from tidepool.sources.tables import read_table

WINDOW_MS = 10_000
LATENESS_MS = 5_000


def with_prior_max(visits: DataFrame, columns: list[str],
                   rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Add ``prior_max_ts``: the greatest ts_ms among rows with a smaller seq (null for the first)."""
    cols = list(dict.fromkeys(["seq", "ts_ms"] + columns))
    scan = ChunkedScan(visits.select(*cols), [], "seq", rows_per_chunk)
    before = scan.running(Window.unboundedPreceding, -1)
    rows = scan.rows.withColumn("_m", F.max("ts_ms").over(before))
    rows = scan.carry(rows, [F.max("ts_ms").alias("m")],
                      lambda by_key, earlier: [F.max("m").over(earlier).alias("_cm")],
                      from_source=True)
    return rows.select(*cols, F.greatest("_m", "_cm").alias("prior_max_ts"))


def watermarks(visits: DataFrame, delay_ms: int = 2_000,
               rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """The watermark each row met on arrival: ``M - delay - 1``."""
    rows = with_prior_max(visits, [], rows_per_chunk)
    return rows.select("seq", "ts_ms",
                       (F.col("prior_max_ts") - F.lit(delay_ms + 1)).alias("watermark_ms"))


def classify(visits: DataFrame, size_ms: int = WINDOW_MS, delay_ms: int = 0,
             lateness_ms: int = LATENESS_MS, columns: list[str] | None = None,
             rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Add window_start_ms and class: 'on_time', 'late_accepted' or 'too_late'."""
    rows = with_prior_max(visits, columns or [], rows_per_chunk)
    start = window_start_ms("ts_ms", size_ms)
    end = start + F.lit(size_ms)
    wm = F.col("prior_max_ts") - F.lit(delay_ms)
    cls = (F.when(F.col("prior_max_ts").isNull() | (wm < end), "on_time")
           .when(wm < end + F.lit(lateness_ms), "late_accepted")
           .otherwise("too_late"))
    return rows.withColumn("window_start_ms", start).withColumn("class", cls)


def counts_with_lateness(classified: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Final per-user window counts over on-time and accepted late rows."""
    kept = classified.where((F.col("class") != "too_late") & F.col("user").isNotNull())
    return (kept.groupBy("window_start_ms", "user").agg(F.count(F.lit(1)).alias("clicks"))
            .select("window_start_ms",
                    (F.col("window_start_ms") + F.lit(size_ms)).alias("window_end_ms"),
                    "user", "clicks"))


def too_late(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("class") == "too_late").select(
        "seq", "user", "url", "ts_ms", "window_start_ms")


def _classified_table(spark: SparkSession, folder: str, job: str) -> tuple[str, DataFrame]:
    """Classify once and write it, so both outputs read a table, not a lineage."""
    out = run_folder(spark, job)
    classify(read_table(spark, folder, "visits"), columns=["user", "url"]) \
        .write.mode("error").parquet(f"{out}/classified")
    return out, spark.read.parquet(f"{out}/classified")


def watermark_audit(spark: SparkSession, folder: str) -> DataFrame:
    return watermarks(read_table(spark, folder, "visits"))


def late_row_classes(spark: SparkSession, folder: str) -> DataFrame:
    return classify(read_table(spark, folder, "visits")).select(
        "seq", "ts_ms", "window_start_ms", "class")


def late_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per user and window; too-late rows are written to a side output."""
    out, classified = _classified_table(spark, folder, "late_window_counts")
    too_late(classified).write.mode("error").parquet(f"{out}/too_late")
    return counts_with_lateness(classified)


def too_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    return too_late(classify(read_table(spark, folder, "visits"), columns=["user", "url"]))


_C = """WITH v AS (SELECT DISTINCT seq, "user", url, ts_ms FROM visits),
m AS (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx,
             CAST(floor(ts_ms / 10000) AS BIGINT) * 10000 AS ws FROM v),
c AS (SELECT *, CASE WHEN mx IS NULL OR mx < ws + 10000 THEN 'on_time'
                     WHEN mx < ws + 15000 THEN 'late_accepted' ELSE 'too_late' END AS class FROM m)
"""

WATERMARK_SQL = """
WITH v AS (SELECT DISTINCT seq, ts_ms FROM visits)
SELECT seq, ts_ms,
       max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2001 AS watermark_ms
FROM v"""

LATE_CLASSES_SQL = _C + "SELECT seq, ts_ms, ws AS window_start_ms, class FROM c"

LATE_COUNTS_SQL = _C + """
SELECT ws AS window_start_ms, ws + 10000 AS window_end_ms, "user", count(*) AS clicks
FROM c WHERE class <> 'too_late' AND "user" IS NOT NULL GROUP BY ws, "user\""""

TOO_LATE_SQL = _C + """
SELECT seq, "user", url, ts_ms, ws AS window_start_ms FROM c WHERE class = 'too_late'"""
