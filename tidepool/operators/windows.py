"""Clickstream metrics per tumbling event-time window.

All jobs read the click table ``visits(seq, user, url, ts_ms, ingest_time)``.
Redelivered copies share ``seq``; counts of rows count each delivery once.
Every metric is a hash aggregate with map-side partial aggregation, so a hot
window or user does not funnel raw rows into one task; the top-N steps rank
per-window counts (``WindowGroupLimit``) rather than raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.time import window_start_ms
from tidepool.plans.dedupe import one_per_key
from tidepool.sources.tables import read_table

WINDOW_MS = 10_000


def _with_window(df: DataFrame, size_ms: int) -> DataFrame:
    return df.withColumn("window_start_ms", window_start_ms("ts_ms", size_ms))


def _bounds(size_ms: int) -> list:
    return [F.col("window_start_ms"),
            (F.col("window_start_ms") + F.lit(size_ms)).cast("bigint").alias("window_end_ms")]


def page_views(visits: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Rows per window, labelled with the user of the window's first arrival."""
    rows = _with_window(one_per_key(visits, "seq", ["user", "ts_ms"]), size_ms)
    agg = rows.groupBy("window_start_ms").agg(
        F.count(F.lit(1)).alias("pv"), F.min_by("user", "seq").alias("first_user"))
    return agg.select(*_bounds(size_ms), "pv", "first_user")


def unique_visitors(visits: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Exact distinct non-null users per window; copies cannot change it."""
    rows = _with_window(visits.select("user", "ts_ms"), size_ms)
    agg = rows.groupBy("window_start_ms").agg(F.count_distinct("user").alias("uv"))
    return agg.select(*_bounds(size_ms), "uv")


def _user_counts(visits: DataFrame, size_ms: int, deduped: bool = False) -> DataFrame:
    rows = visits if deduped else one_per_key(visits, "seq", ["user", "ts_ms"])
    return _with_window(rows, size_ms).groupBy("window_start_ms", "user").agg(
        F.count(F.lit(1)).alias("n"))


def _pv_uv(user_counts: DataFrame) -> DataFrame:
    return (user_counts.groupBy("window_start_ms")
            .agg(F.sum("n").cast("bigint").alias("pv"), F.count("user").alias("uv"))
            .withColumn("ratio", F.when(F.col("uv") > 0,
                                        F.col("pv").cast("double") / F.col("uv"))))


def views_per_visitor(visits: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """PV / UV per window: counts per (window, user) first, then per window."""
    return _pv_uv(_user_counts(visits, size_ms)).select(*_bounds(size_ms), "pv", "uv", "ratio")


def user_clicks(visits: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Clicks per window and non-null user."""
    rows = one_per_key(visits.where(F.col("user").isNotNull()), "seq", ["user", "ts_ms"])
    agg = _with_window(rows, size_ms).groupBy("window_start_ms", "user").agg(
        F.count(F.lit(1)).alias("clicks"))
    return agg.select(*_bounds(size_ms), "user", "clicks")


def url_views(visits: DataFrame, size_ms: int = WINDOW_MS, deduped: bool = False) -> DataFrame:
    """Views per window and non-null url."""
    rows = visits.where(F.col("url").isNotNull())
    if not deduped:
        rows = one_per_key(rows, "seq", ["url", "ts_ms"])
    agg = _with_window(rows, size_ms).groupBy("window_start_ms", "url").agg(
        F.count(F.lit(1)).alias("views"))
    return agg.select(*_bounds(size_ms), "url", "views")


def rank_urls(counts: DataFrame, n: int = 3) -> DataFrame:
    """Top ``n`` urls per window of a (window, url, views) table.

    Ties on views go to the url first in code point order (UTF-8 byte order).
    """
    w = Window.partitionBy("window_start_ms").orderBy(F.desc("views"), F.asc("url"))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n)
            .select("window_start_ms", "window_end_ms", "rank", "url", "views"))


def top_urls(visits: DataFrame, size_ms: int = WINDOW_MS, n: int = 3) -> DataFrame:
    return rank_urls(url_views(visits, size_ms), n)


def top_urls_text(visits: DataFrame, size_ms: int = WINDOW_MS, n: int = 3) -> DataFrame:
    """One row per window: the top urls, their views, and a printable report."""
    ranked = top_urls(visits, size_ms, n)
    per_window = ranked.groupBy("window_start_ms", "window_end_ms").agg(
        F.sort_array(F.collect_list(F.struct("rank", "url", "views"))).alias("top"))
    lines = F.transform("top", lambda e: F.format_string(
        "No.%d %s views=%d", e["rank"], e["url"], e["views"]))
    return per_window.select(
        "window_start_ms", "window_end_ms",
        F.transform("top", lambda e: e["url"]).alias("urls"),
        F.transform("top", lambda e: e["views"]).alias("views"),
        F.concat(F.format_string("window [%d, %d)\n", "window_start_ms", "window_end_ms"),
                 F.array_join(lines, "\n")).alias("report"))


def dashboard(visits: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """PV, UV, ratio and the most viewed url of each window, in one row.

    The most viewed url is ``min(struct(-views, url))`` over the per-url
    counts: an aggregate, so no window function runs over a hot window.
    Both halves read one aggregate per (window, user, url) of one
    deduplication of the visits.
    """
    rows = _with_window(one_per_key(visits, "seq", ["user", "url", "ts_ms"]), size_ms)
    triples = rows.groupBy("window_start_ms", "user", "url").agg(F.count(F.lit(1)).alias("n"))
    per_user = triples.groupBy("window_start_ms", "user").agg(F.sum("n").alias("n"))
    metrics = _pv_uv(per_user).select(*_bounds(size_ms), "pv", "uv", "ratio")
    per_url = (triples.where(F.col("url").isNotNull()).groupBy("window_start_ms", "url")
               .agg(F.sum("n").alias("views")))
    top = (per_url.groupBy("window_start_ms")
           .agg(F.min(F.struct((-F.col("views")).alias("neg_views"), F.col("url"))).alias("t"))
           .select("window_start_ms", F.col("t.url").alias("top_url"),
                   (-F.col("t.neg_views")).cast("bigint").alias("top_url_views")))
    return (metrics.join(top, "window_start_ms", "left")
            .select("window_start_ms", "window_end_ms", "pv", "uv", "ratio",
                    "top_url", "top_url_views"))


def daily_clicks(visits: DataFrame, offset: str = "16 hours") -> DataFrame:
    """Rows per processing-time day; days open at 16:00 UTC, midnight at UTC+8."""
    rows = one_per_key(visits, "seq", ["ingest_time"])
    return (rows.groupBy(F.window("ingest_time", "1 day", "1 day", offset).alias("w"))
            .agg(F.count(F.lit(1)).alias("clicks"))
            .select(F.col("w.start").alias("day_start"), "clicks"))


# ---- jobs over a table folder ------------------------------------------------

def window_page_views(spark: SparkSession, folder: str) -> DataFrame:
    return page_views(read_table(spark, folder, "visits"))


def window_unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    return unique_visitors(read_table(spark, folder, "visits"))


def window_views_per_visitor(spark: SparkSession, folder: str) -> DataFrame:
    return views_per_visitor(read_table(spark, folder, "visits"))


def window_user_clicks(spark: SparkSession, folder: str) -> DataFrame:
    return user_clicks(read_table(spark, folder, "visits"))


def window_url_views(spark: SparkSession, folder: str) -> DataFrame:
    return url_views(read_table(spark, folder, "visits"))


def top_urls_ranked(spark: SparkSession, folder: str) -> DataFrame:
    return top_urls(read_table(spark, folder, "visits"))


def top_urls_report(spark: SparkSession, folder: str) -> DataFrame:
    return top_urls_text(read_table(spark, folder, "visits"))


def clickstream_window_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard(read_table(spark, folder, "visits"))


def daily_clicks_utc8(spark: SparkSession, folder: str) -> DataFrame:
    return daily_clicks(read_table(spark, folder, "visits"))


# ---- reference SQL (DuckDB), over views named like the tables ------------------

_V = "WITH v AS (SELECT DISTINCT * FROM visits), w AS (SELECT *, CAST(floor(ts_ms / 10000) AS BIGINT) * 10000 AS ws FROM v) "

PAGE_VIEWS_SQL = _V + """
SELECT ws AS window_start_ms, ws + 10000 AS window_end_ms, count(*) AS pv,
       arg_min_null("user", seq) AS first_user
FROM w GROUP BY ws"""

UNIQUE_VISITORS_SQL = _V + """
SELECT ws AS window_start_ms, ws + 10000 AS window_end_ms, count(DISTINCT "user") AS uv
FROM w GROUP BY ws"""

VIEWS_PER_VISITOR_SQL = _V + """
SELECT ws AS window_start_ms, ws + 10000 AS window_end_ms, count(*) AS pv,
       count(DISTINCT "user") AS uv,
       CASE WHEN count(DISTINCT "user") > 0 THEN count(*) / count(DISTINCT "user") END AS ratio
FROM w GROUP BY ws"""

USER_CLICKS_SQL = _V + """
SELECT ws AS window_start_ms, ws + 10000 AS window_end_ms, "user", count(*) AS clicks
FROM w WHERE "user" IS NOT NULL GROUP BY ws, "user\""""

URL_VIEWS_SQL = _V + """
SELECT ws AS window_start_ms, ws + 10000 AS window_end_ms, url, count(*) AS views
FROM w WHERE url IS NOT NULL GROUP BY ws, url"""

_RANKED = _V + """, c AS (
  SELECT ws, url, count(*) AS views FROM w WHERE url IS NOT NULL GROUP BY ws, url),
r AS (SELECT ws, url, views,
             row_number() OVER (PARTITION BY ws ORDER BY views DESC, url) AS rank FROM c)
"""

TOP_URLS_SQL = _RANKED + """
SELECT ws AS window_start_ms, ws + 10000 AS window_end_ms, CAST(rank AS INTEGER) AS rank,
       url, views FROM r WHERE rank <= 3"""

TOP_URLS_ARRAYS_SQL = _RANKED + """
SELECT ws AS window_start_ms, ws + 10000 AS window_end_ms,
       list(url ORDER BY rank) AS urls, list(views ORDER BY rank) AS views
FROM r WHERE rank <= 3 GROUP BY ws"""

DASHBOARD_SQL = _RANKED + """, m AS (
  SELECT ws, count(*) AS pv, count(DISTINCT "user") AS uv FROM w GROUP BY ws)
SELECT m.ws AS window_start_ms, m.ws + 10000 AS window_end_ms, pv, uv,
       CASE WHEN uv > 0 THEN pv / uv END AS ratio, r.url AS top_url, r.views AS top_url_views
FROM m LEFT JOIN r ON r.ws = m.ws AND r.rank = 1"""

DAILY_CLICKS_SQL = """
WITH v AS (SELECT DISTINCT * FROM visits)
SELECT time_bucket(INTERVAL 1 DAY, ingest_time::TIMESTAMP, TIMESTAMP '2000-01-01 16:00:00') AS day_start,
       count(*) AS clicks
FROM v GROUP BY 1"""
