"""Visitor sessions: runs of one user's visits without a long pause.

A session may be as long as its user never pauses, so neither a user nor a
session is held by one task.  Visits are cut into chunks of event time; each
chunk learns from the ones before it when the user was last seen and when the
current session began.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.time import window_start_ms
from tidepool.plans.prefix import DEFAULT_ROWS_PER_CHUNK, ChunkedScan
from tidepool.plans.snapshot import written_once
from tidepool.sources.tables import read_table

GAP_MS = 1_800_000
DAY_MS = 86_400_000
FUNNEL = ("/home", "/detail", "/cart", "/pay")


def page(url: str | Column = "url") -> Column:
    """The url up to the first question mark; null for a null url."""
    return F.substring_index(url, "?", 1)


def with_sessions(visits: DataFrame, gap_ms: int = GAP_MS,
                  rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """``seq, user, url, ts_ms, session_start_ms`` of every visit with a user, copies removed.

    A visit opens a session if it comes more than ``gap_ms`` after the user's visit
    before it.  ``user, session_start_ms`` names a session.
    """
    scan = ChunkedScan(visits.select("seq", "user", "url", "ts_ms"), ["user"], ["ts_ms", "seq"], rows_per_chunk)
    rows = scan.carry(scan.rows, [F.max("ts_ms").alias("last")],
                      lambda by_key, earlier: [F.max("last").over(earlier).alias("last_seen")], from_source=True)
    before = F.coalesce(F.lag("ts_ms").over(scan.ordered()), "last_seen")
    opens = before.isNull() | (F.col("ts_ms") - before > gap_ms)
    rows = rows.withColumn("opened", F.when(opens, F.col("ts_ms")))
    inside = rows.withColumn("current", F.max("opened").over(scan.running()))
    found = scan.carry(inside, [F.max("opened").alias("latest")],
                       lambda by_key, earlier: [F.max("latest").over(earlier).alias("carried")])
    return found.select("seq", "user", "url", "ts_ms", F.coalesce("current", "carried").alias("session_start_ms"))


def summarise_sessions(visits: DataFrame) -> DataFrame:
    """One row per session of ``with_sessions``: its bounds, size, landing and exit page."""
    place = F.struct("ts_ms", "seq")
    return visits.groupBy("user", "session_start_ms").agg(
        F.max("ts_ms").alias("session_end_ms"), F.count(F.lit(1)).alias("views"),
        F.count_distinct("url").alias("pages"), F.min_by("url", place).alias("landing_url"),
        F.max_by("url", place).alias("exit_url"))


def user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return summarise_sessions(with_sessions(read_table(spark, folder, "visits"))).select(
        "user", "session_start_ms", "session_end_ms", "views", "pages", "landing_url", "exit_url")


def steps_reached(visits: DataFrame, steps: tuple[str, ...] = FUNNEL) -> DataFrame:
    """``user, session_start_ms, reached``: how many of the steps each session took in order.

    The first visit to step one is found for every session, then the first visit to
    step two after it, and so on.  Each search is an aggregate over the visits to one
    page, so a long session is summarised by many tasks.
    """
    visits = visits.select("user", "session_start_ms", F.struct("ts_ms", "seq").alias("place"), page().alias("page"))
    session = ["user", "session_start_ms"]
    reached = visits.select(*session).distinct().withColumn("reached", F.lit(0))
    at = None
    for number, step in enumerate(steps, 1):
        there = visits.filter(F.col("page") == step)
        if at is not None:
            there = there.join(at, session).filter("place > at")
        at = there.groupBy(*session).agg(F.min("place").alias("at"))
        reached = reached.unionByName(at.select(*session, F.lit(number).alias("reached")))
    return reached.groupBy(*session).agg(F.max("reached").alias("reached"))


def funnel(visits: DataFrame, steps: tuple[str, ...] = FUNNEL) -> DataFrame:
    """Per UTC day of session start and step, the sessions that got there, and their share."""
    days = steps_reached(visits, steps).groupBy(window_start_ms("session_start_ms", DAY_MS).alias("day_start_ms")).agg(
        F.count(F.lit(1)).alias("all"), *[F.count_if(F.col("reached") >= n).alias(f"s{n}")
                                          for n in range(1, len(steps) + 1)])
    row = [F.struct(F.lit(n).alias("step"), F.lit(p).alias("page"), F.col(f"s{n}").alias("sessions"))
           for n, p in enumerate(steps, 1)]
    return days.select("day_start_ms", "all", F.explode(F.array(*row)).alias("r")).select(
        "day_start_ms", "r.step", "r.page", "r.sessions", (F.col("r.sessions") / F.col("all")).alias("rate"))


def purchase_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return funnel(written_once(with_sessions(read_table(spark, folder, "visits")), "session-visits"))


def transitions(visits: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """From each page, where sessions go next, how often, and as what share of its visits.

    ``visits`` come from ``with_sessions``.  Visits without a url are skipped.  A null
    next page stands for leaving the site.
    """
    seen = visits.filter("url is not null").withColumn("page", page())
    scan = ChunkedScan(seen.select("user", "session_start_ms", "ts_ms", "seq", "page"), ["user", "session_start_ms"],
                       ["ts_ms", "seq"], rows_per_chunk)
    inside = scan.rows.withColumn("next", F.lead("page").over(scan.ordered()))
    moves = scan.carry(inside, [F.min_by("page", F.struct("ts_ms", "seq")).alias("first")],
                       lambda by_key, earlier: [F.lead("first").over(by_key).alias("later")]).groupBy(
        "page", F.coalesce("next", "later").alias("next_page")).agg(F.count(F.lit(1)).alias("moves"))
    total = moves.groupBy(F.col("page").alias("from")).agg(F.sum("moves").alias("total"))
    return moves.join(total, F.col("page") == F.col("from")).select(
        "page", "next_page", "moves", (F.col("moves") / F.col("total")).alias("share"))


def page_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return transitions(written_once(with_sessions(read_table(spark, folder, "visits")), "session-visits"))


_SESSIONS = """
WITH v AS (SELECT DISTINCT seq, "user", url, ts_ms FROM visits WHERE "user" IS NOT NULL),
     o AS (SELECT *, ts_ms - lag(ts_ms) OVER u > 1800000 AS late FROM v WINDOW u AS (PARTITION BY "user" ORDER BY ts_ms, seq)),
     s AS (SELECT *, max(CASE WHEN late IS NOT FALSE THEN ts_ms END)
             OVER (PARTITION BY "user" ORDER BY ts_ms, seq) AS session_start_ms, split_part(url, '?', 1) AS page FROM o)"""

USER_SESSIONS_SQL = _SESSIONS + """
SELECT "user", session_start_ms, max(ts_ms), count(*), count(DISTINCT url),
  first(url ORDER BY ts_ms, seq), last(url ORDER BY ts_ms, seq)
FROM s GROUP BY "user", session_start_ms"""

FUNNEL_SQL = _SESSIONS + """,
     p AS (SELECT "user", session_start_ms, coalesce(string_agg(CASE page WHEN '/home' THEN 'h' WHEN '/detail' THEN 'd'
             WHEN '/cart' THEN 'c' WHEN '/pay' THEN 'p' END, '' ORDER BY ts_ms, seq), '') AS path FROM s GROUP BY ALL),
     f AS (SELECT session_start_ms - session_start_ms % 86400000 AS day_start_ms, path FROM p),
     k AS (SELECT * FROM (VALUES (1, '/home', 'h'), (2, '/detail', 'h.*d'), (3, '/cart', 'h.*d.*c'),
             (4, '/pay', 'h.*d.*c.*p')) AS k(step, page, pattern))
SELECT day_start_ms, step, page, count(*) FILTER (WHERE regexp_matches(path, pattern)) AS sessions,
  sessions / count(*) AS rate
FROM f, k GROUP BY day_start_ms, step, page"""

TRANSITIONS_SQL = _SESSIONS + """,
     m AS (SELECT page, lead(page) OVER (PARTITION BY "user", session_start_ms ORDER BY ts_ms, seq) AS next_page
           FROM s WHERE url IS NOT NULL)
SELECT page, next_page, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY page) AS share
FROM m GROUP BY page, next_page"""
