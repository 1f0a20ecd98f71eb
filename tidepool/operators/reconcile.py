"""Payment reconciliation between app events and third-party notices.

Inputs: ``app_events(seq, order_id, event_type, ts_ms)``; only rows whose type
is exactly 'pay' take part.  ``third_party_events(seq, order_id, event_type,
provider, ts_ms)``; all rows take part.  Copies share seq within a table.

* untimed match: orders present on both sides (``intersect``);
* deadline match: every pair within ``wait`` ms is matched, unmatched rows
  are reported missing.  The time tolerance is folded into the join key by
  bucketing time into ``wait``-wide buckets and repeating the other side into
  the three neighbouring buckets, so a hot order is split by time and the
  joins are plain equi-joins that adaptive execution can split further;
* one-to-one match: per order, rows are taken in time order, a match consumes
  the waiting row, a repeat replaces it and a deadline expires it.  The state
  is at most one waiting row, always the previous row, so the whole machine
  reduces to window functions (lag, lead and a running maximum), with no
  per-row Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.plans.dedupe import one_per_key
from tidepool.plans.prefix import CHUNK, DEFAULT_ROWS_PER_CHUNK, ChunkedScan, materialize
from tidepool.sources.tables import read_table

WAIT_MS = 5_000
HOUR_MS = 3_600_000


def normalised_app(app_events: DataFrame) -> DataFrame:
    """App pay rows, one per seq: order_id, app_seq, app_ts."""
    return _app(app_events)


def normalised_third_party(third_party_events: DataFrame) -> DataFrame:
    """Third-party rows, one per seq: order_id, third_party_seq, tp_ts, provider."""
    return _third_party(third_party_events)


def _app(app_events: DataFrame) -> DataFrame:
    pays = app_events.where(F.col("event_type") == "pay")
    return one_per_key(pays, "seq", ["order_id", "ts_ms"]).select(
        "order_id", F.col("seq").alias("app_seq"), F.col("ts_ms").alias("app_ts"))


def _third_party(third_party_events: DataFrame) -> DataFrame:
    return one_per_key(third_party_events, "seq", ["order_id", "provider", "ts_ms"]).select(
        "order_id", F.col("seq").alias("third_party_seq"), F.col("ts_ms").alias("tp_ts"),
        "provider")


def untimed_matches(app_events: DataFrame, third_party_events: DataFrame) -> DataFrame:
    """Orders with an app payment and any third-party event."""
    app = app_events.where(F.col("event_type") == "pay").select("order_id")
    return app.intersect(third_party_events.select("order_id"))


def _neighbour_buckets(ts: str, wait_ms: int, width: int):
    return F.explode(F.sequence(F.floor((F.col(ts) - F.lit(wait_ms)) / F.lit(width)).cast("bigint"),
                                F.floor((F.col(ts) + F.lit(wait_ms)) / F.lit(width)).cast("bigint")))


def pairs_within(app: DataFrame, tp: DataFrame, wait_ms: int = WAIT_MS) -> DataFrame:
    """Matched pairs of normalised app rows (order_id, app_seq, app_ts) and
    third-party rows (order_id, third_party_seq, tp_ts, provider)."""
    width = max(1, wait_ms)
    app_b = app.withColumn("_bucket", F.floor(F.col("app_ts") / F.lit(width)).cast("bigint"))
    tp_many = tp.withColumn("_bucket", _neighbour_buckets("tp_ts", wait_ms, width))
    within = F.abs(F.col("tp_ts") - F.col("app_ts")) <= F.lit(wait_ms)
    return (app_b.join(tp_many, ["order_id", "_bucket"]).where(within)
            .select("order_id", "app_seq", "third_party_seq", F.lit("matched").alias("status"),
                    "app_ts", "tp_ts", "provider"))


def deadline_outcomes(app_events: DataFrame, third_party_events: DataFrame,
                      wait_ms: int = WAIT_MS) -> DataFrame:
    """Matched pairs and missing sides, with both times and the provider."""
    width = max(1, wait_ms)
    app, tp = _app(app_events), _third_party(third_party_events)
    within = F.abs(F.col("tp_ts") - F.col("app_ts")) <= F.lit(wait_ms)

    app_b = app.withColumn("_bucket", F.floor(F.col("app_ts") / F.lit(width)).cast("bigint"))
    tp_b = tp.withColumn("_bucket", F.floor(F.col("tp_ts") / F.lit(width)).cast("bigint"))
    tp_many = tp.withColumn("_bucket", _neighbour_buckets("tp_ts", wait_ms, width))
    app_many = app.withColumn("_bucket", _neighbour_buckets("app_ts", wait_ms, width))
    key = ["order_id", "_bucket"]
    matched = app_b.join(tp_many, key).where(within)
    unmatched_app = app_b.join(tp_many.select(*key, "tp_ts"),
                               [app_b[k] == tp_many[k] for k in key]
                               + [F.abs(tp_many.tp_ts - app_b.app_ts) <= F.lit(wait_ms)],
                               "left_anti")
    unmatched_tp = tp_b.join(app_many.select(*key, "app_ts"),
                             [tp_b[k] == app_many[k] for k in key]
                             + [F.abs(tp_b.tp_ts - app_many.app_ts) <= F.lit(wait_ms)],
                             "left_anti")
    cols = ["order_id", "app_seq", "third_party_seq", "status", "app_ts", "tp_ts", "provider"]
    none_l, none_s = F.lit(None).cast("bigint"), F.lit(None).cast("string")
    return (matched.withColumn("status", F.lit("matched")).select(*cols)
            .unionByName(unmatched_app.select(
                "order_id", "app_seq", none_l.alias("third_party_seq"),
                F.lit("third_party_missing").alias("status"), "app_ts",
                none_l.alias("tp_ts"), none_s.alias("provider")))
            .unionByName(unmatched_tp.select(
                "order_id", none_l.alias("app_seq"), "third_party_seq",
                F.lit("app_missing").alias("status"), none_l.alias("app_ts"), "tp_ts",
                "provider")))


def deadline_reconcile(app_events: DataFrame, third_party_events: DataFrame,
                       wait_ms: int = WAIT_MS) -> DataFrame:
    return deadline_outcomes(app_events, third_party_events, wait_ms).select(
        "order_id", "app_seq", "third_party_seq", "status")


def status_by_provider(outcomes: DataFrame) -> DataFrame:
    """Hourly outcome counts per provider; an outcome's time is its earlier side's."""
    t = F.least("app_ts", "tp_ts")
    hour = (t - F.pmod(t, F.lit(HOUR_MS))).cast("bigint")
    return (outcomes.select(hour.alias("hour_start_ms"), "provider", "status")
            .groupBy("hour_start_ms", "provider", "status")
            .agg(F.count(F.lit(1)).alias("outcomes")))


def one_to_one(app_events: DataFrame, third_party_events: DataFrame,
               wait_ms: int = WAIT_MS, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Reconcile where a match consumes the waiting row and a repeat replaces it.

    Rows of an order are taken by (ts, app before third party, seq).  Only the
    previous row can be waiting, so row i consumes row i-1 exactly when they
    are on different sides, at most ``wait`` apart, and row i-1 did not itself
    consume.  Within a run of such rows consumers alternate, so a consumer is
    a row at odd distance from the last row that could not consume.  A row
    that neither consumes nor is consumed expires unless the next row
    replaces it (same side, within ``wait``).

    The rows of an order are cut into chunks of event time (``ChunkedScan``),
    so a hot order is spread over many tasks; two small carries bring in the
    previous row and row count of earlier chunks, then the last break of
    earlier chunks and the first row of the next chunk.
    """
    app = _app(app_events).select("order_id", F.lit(0).alias("side"),
                                  F.col("app_seq").alias("seq"), F.col("app_ts").alias("ts"))
    tp = _third_party(third_party_events).select(
        "order_id", F.lit(1).alias("side"), F.col("third_party_seq").alias("seq"),
        F.col("tp_ts").alias("ts"))
    scan = ChunkedScan(app.unionByName(tp), ["order_id"], ["ts", "side", "seq"],
                       rows_per_chunk, unique=["side", "seq"])
    w = scan.ordered()
    me = F.struct("ts", "side", "seq")

    # The previous row and the row number, across chunk boundaries.
    rows = (scan.rows.withColumn("_r", F.row_number().over(w))
            .withColumn("_lag", F.lag(me).over(w)))
    rows = scan.carry(rows, [F.count_distinct("side", "seq").alias("n"), F.max(me).alias("last")],
                      lambda by_key, earlier: [F.sum("n").over(earlier).alias("_cn"),
                                               F.lag("last").over(by_key).alias("_clast")],
                      from_source=True)
    prev = F.when(F.col("_r") == 1, F.col("_clast")).otherwise(F.col("_lag"))
    rows = (rows.withColumn("_i", F.col("_r") + F.coalesce("_cn", F.lit(0)))
            .withColumn("_prev", prev)
            .withColumn("_can", F.col("_prev").isNotNull() & (F.col("_prev.side") != F.col("side"))
                        & (F.col("ts") - F.col("_prev.ts") <= F.lit(wait_ms)))
            .withColumn("_brk", F.when(~F.col("_can"), F.col("_i")))
            .drop("_r", "_lag", "_cn", "_clast"))
    rows = materialize(rows)

    # The last row that could not consume before each chunk, and the next
    # chunk's first row (whether it consumes, and its time), from one pass
    # over per-chunk summaries.
    sums = rows.groupBy(*scan.part).agg(
        F.max("_brk").alias("mb"),
        F.min(F.struct("ts", "side", "seq", "_can", "_i", "_brk")).alias("f"))
    by_key = Window.partitionBy("order_id").orderBy(CHUNK)
    sums = sums.withColumn("_cb", F.max("mb").over(by_key.rowsBetween(Window.unboundedPreceding, -1)))
    first_consumes = F.col("f._can") & (
        (F.col("f._i") - F.greatest(F.col("f._brk"), F.col("_cb"))) % 2 == 1)
    sums = sums.withColumn("_fc", F.struct(first_consumes.alias("c"), F.col("f.ts").alias("ts")))
    carry = sums.select(*scan.part, "_cb", F.lead("_fc").over(by_key).alias("_next"))
    rows = rows.join(carry, scan.part, "left")
    start = F.greatest(F.max("_brk").over(scan.running()), F.col("_cb"))
    rows = (rows.withColumn("_consumes", F.col("_can") & ((F.col("_i") - start) % 2 == 1))
            .withColumn("_last", F.lead("seq").over(w).isNull()))
    rows = (rows.withColumn("_nconsumes", F.when(F.col("_last"), F.col("_next.c"))
                            .otherwise(F.lead("_consumes").over(w)))
            .withColumn("_nts", F.when(F.col("_last"), F.col("_next.ts"))
                        .otherwise(F.lead("ts").over(w))))

    matched = rows.where("_consumes").select(
        "order_id",
        F.when(F.col("side") == 0, F.col("seq")).otherwise(F.col("_prev.seq")).alias("app_seq"),
        F.when(F.col("side") == 1, F.col("seq")).otherwise(F.col("_prev.seq")).alias("third_party_seq"),
        F.lit("matched").alias("status"))
    expires = (~F.col("_consumes") & ~F.coalesce("_nconsumes", F.lit(False))
               & (F.col("_nts").isNull() | (F.col("_nts") - F.col("ts") > F.lit(wait_ms))))
    missing = rows.where(expires).select(
        "order_id",
        F.when(F.col("side") == 0, F.col("seq")).alias("app_seq"),
        F.when(F.col("side") == 1, F.col("seq")).alias("third_party_seq"),
        F.when(F.col("side") == 0, "third_party_missing").otherwise("app_missing").alias("status"))
    return matched.unionByName(missing)


def payment_match_untimed(spark: SparkSession, folder: str) -> DataFrame:
    return untimed_matches(read_table(spark, folder, "app_events"),
                           read_table(spark, folder, "third_party_events"))


def payment_reconcile_deadline(spark: SparkSession, folder: str) -> DataFrame:
    return deadline_reconcile(read_table(spark, folder, "app_events"),
                              read_table(spark, folder, "third_party_events"))


def payment_reconcile_one_to_one(spark: SparkSession, folder: str) -> DataFrame:
    return one_to_one(read_table(spark, folder, "app_events"),
                      read_table(spark, folder, "third_party_events"))


def payment_status_by_provider(spark: SparkSession, folder: str) -> DataFrame:
    return status_by_provider(deadline_outcomes(read_table(spark, folder, "app_events"),
                                                read_table(spark, folder, "third_party_events")))


_P = """WITH a AS (SELECT DISTINCT seq, order_id, ts_ms FROM app_events WHERE event_type = 'pay'),
t AS (SELECT DISTINCT seq, order_id, provider, ts_ms FROM third_party_events),
m AS (SELECT a.order_id, a.seq AS app_seq, t.seq AS third_party_seq, 'matched' AS status,
             a.ts_ms AS app_ts, t.ts_ms AS tp_ts, t.provider
      FROM a JOIN t ON a.order_id = t.order_id AND abs(t.ts_ms - a.ts_ms) <= 5000),
o AS (SELECT * FROM m
  UNION ALL SELECT order_id, seq, NULL, 'third_party_missing', ts_ms, NULL, NULL FROM a
            WHERE seq NOT IN (SELECT app_seq FROM m)
  UNION ALL SELECT order_id, NULL, seq, 'app_missing', NULL, ts_ms, provider FROM t
            WHERE seq NOT IN (SELECT third_party_seq FROM m))
"""

UNTIMED_SQL = """
SELECT DISTINCT order_id FROM app_events WHERE event_type = 'pay'
INTERSECT SELECT order_id FROM third_party_events"""

DEADLINE_SQL = _P + "SELECT order_id, app_seq, third_party_seq, status FROM o"

BY_PROVIDER_SQL = _P + """
SELECT CAST(floor(least(app_ts, tp_ts) / 3600000) AS BIGINT) * 3600000 AS hour_start_ms,
       provider, status, count(*) AS outcomes
FROM o GROUP BY 1, 2, 3"""
