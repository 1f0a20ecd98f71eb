"""Running per-key values after every row, in arrival (seq) order.

Sensor readings ``(seq, id, vc, ...)`` and clicks ``(seq, user, url, ts_ms, ...)``
give one output row per delivery.  Every job is a ``ChunkedScan``: window
functions inside each (key, arrival chunk) combined with a carry from the
key's earlier chunks, so a hot sensor or user is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.plans.prefix import DEFAULT_ROWS_PER_CHUNK, ChunkedScan, last_n
from tidepool.sources.tables import read_table

JUMP = 10
HISTORY = 5


def jump_alarms(readings: DataFrame, threshold: int = JUMP,
                rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK, keep: tuple[str, ...] = ()) -> DataFrame:
    """Alarm when a level differs from the sensor's previous level by more than ``threshold``.

    ``keep`` names further columns of the readings to return.
    """
    scan = ChunkedScan(readings.select("seq", "id", "vc", *keep), ["id"], "seq", rows_per_chunk)
    w = scan.ordered()
    rows = (scan.rows.withColumn("_first", F.row_number().over(w) == 1)
            .withColumn("_prev", F.lag("vc").over(w)))
    rows = scan.carry(rows, [F.max_by("vc", "seq").alias("_last")],
                      lambda by_key, earlier: [F.lag("_last").over(by_key).alias("_carry")],
                      from_source=True)
    prev = F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_prev"))
    alarm = F.coalesce(F.abs(F.col("vc").cast("bigint") - prev) > F.lit(threshold), F.lit(False))
    return rows.select("seq", "id", "vc", alarm.alias("alarm"), *keep)


def alarm_rate(readings: DataFrame, threshold: int = JUMP, bucket_ms: int = 3_600_000,
               rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per sensor and event-time hour: readings, jump alarms and the alarm share."""
    alarms = jump_alarms(readings, threshold, rows_per_chunk, keep=("ts_ms",))
    hour = (F.col("ts_ms") - F.pmod("ts_ms", F.lit(bucket_ms))).alias("hour_start_ms")
    return (alarms.groupBy("id", hour)
            .agg(F.count(F.lit(1)).alias("readings"), F.count_if("alarm").alias("alarms"))
            .withColumn("alarm_share", F.col("alarms") / F.col("readings")))


def _sums(readings: DataFrame, rows_per_chunk: int) -> DataFrame:
    """Running readings count, non-null level count and level sum per sensor."""
    scan = ChunkedScan(readings.select("seq", "id", "vc"), ["id"], "seq", rows_per_chunk)
    run = scan.running()
    vc = F.col("vc").cast("bigint")
    rows = (scan.rows.withColumn("_n", F.count(F.lit(1)).over(run))
            .withColumn("_k", F.count(vc).over(run))
            .withColumn("_s", F.sum(vc).over(run)))
    rows = scan.carry(
        rows, [F.count(F.lit(1)).alias("n"), F.count(vc).alias("k"), F.sum(vc).alias("s")],
        lambda by_key, earlier: [F.sum("n").over(earlier).alias("_cn"),
                                 F.sum("k").over(earlier).alias("_ck"),
                                 F.sum("s").over(earlier).alias("_cs")])
    return rows.select(
        "seq", "id",
        (F.col("_n") + F.coalesce("_cn", F.lit(0))).cast("bigint").alias("n"),
        (F.col("_k") + F.coalesce("_ck", F.lit(0))).cast("bigint").alias("k"),
        (F.coalesce("_s", F.lit(0)) + F.coalesce("_cs", F.lit(0))).cast("bigint").alias("s"))


def running_sum(readings: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Readings so far (null levels included) and the sum of non-null levels."""
    return _sums(readings, rows_per_chunk).select(
        "seq", "id", F.col("n").alias("readings"), F.col("s").alias("running_sum"))


def running_average(readings: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Mean of non-null levels so far: truncated toward zero, and exact."""
    sums = _sums(readings, rows_per_chunk)
    has = F.col("k") > 0
    return sums.select(
        "seq", "id",
        F.when(has, F.expr("s div k")).cast("bigint").alias("avg_trunc"),
        F.when(has, F.col("s").cast("double") / F.col("k")).alias("avg"))


def running_distinct_levels(readings: DataFrame,
                            rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Ascending distinct non-null levels of the sensor so far."""
    scan = ChunkedScan(readings.select("seq", "id", "vc"), ["id"], "seq", rows_per_chunk)
    rows = scan.rows.withColumn("_set", F.collect_set("vc").over(scan.running()))
    rows = scan.carry(
        rows, [F.collect_set("vc").alias("levels")],
        lambda by_key, earlier: [
            F.array_distinct(F.flatten(F.collect_list("levels").over(earlier))).alias("_carry")],
        from_source=True)
    empty = F.array().cast("array<int>")
    levels = F.array_sort(F.array_union(F.coalesce("_carry", empty), F.col("_set")))
    return rows.select("seq", "id", levels.alias("levels"))


def recent_values(rows: DataFrame, key: str, value: str, n: int | None = HISTORY,
                  rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """(seq, key, history): the key's last ``n`` values up to each row, oldest first.

    Null values stay as null elements.  ``n=None`` keeps every value, which
    makes the output quadratic per key.
    """
    scan = ChunkedScan(rows.select("seq", key, value), [key], "seq", rows_per_chunk)
    item = F.struct(F.col(value).alias("v"))  # wrapped so nulls survive collect_list
    frame = scan.running() if n is None else scan.running(-(n - 1), Window.currentRow)
    out = scan.rows.withColumn("_h", F.collect_list(item).over(frame))

    def carried(by_key, earlier):
        if n is None:
            return [F.flatten(F.collect_list("_tail").over(earlier)).alias("_carry")]
        recent = F.flatten(F.collect_list("_tail").over(by_key.rowsBetween(-n, -1)))
        return [last_n(recent, n).alias("_carry")]

    out = scan.carry(out, [F.max_by("_h", "seq").alias("_tail")], carried)
    empty = F.array().cast(out.schema["_h"].dataType.simpleString())
    joined = F.concat(F.coalesce("_carry", empty), F.col("_h"))
    hist = joined if n is None else last_n(joined, n)
    return out.select("seq", key, F.transform(hist, lambda e: e["v"]).alias("history"))


def level_history(readings: DataFrame, n: int | None = HISTORY,
                  rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """The sensor's last ``n`` levels up to each reading, oldest first, nulls kept."""
    return recent_values(readings, "id", "vc", n, rows_per_chunk)


def running_latest(visits: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per user so far: greatest event time, the visit holding it, and the first url."""
    users = visits.where(F.col("user").isNotNull()).select("seq", "user", "url", "ts_ms")
    scan = ChunkedScan(users, ["user"], "seq", rows_per_chunk)
    run = scan.running()
    best = F.struct(F.col("ts_ms"), (-F.col("seq")).alias("neg_seq"), F.col("url"))
    first = F.struct(F.col("seq"), F.col("url"))
    rows = (scan.rows.withColumn("_best", F.max(best).over(run))
            .withColumn("_first", F.min(first).over(run)))
    rows = scan.carry(
        rows, [F.max(best).alias("b"), F.min(first).alias("f")],
        lambda by_key, earlier: [F.max("b").over(earlier).alias("_cb"),
                                 F.min("f").over(earlier).alias("_cf")],
        from_source=True)
    b = F.greatest("_best", "_cb")
    f = F.least("_first", "_cf")
    return rows.select("seq", "user", b["ts_ms"].alias("max_ts_ms"),
                       (-b["neg_seq"]).alias("latest_seq"), b["url"].alias("latest_url"),
                       f["url"].alias("first_url"))


def running_leader(visits: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """After every visit, the user with the most visits so far.

    Each row's user count after it is a per-user running count; the leader
    after row s is the maximum of (count, seq, user) over rows up to s, since
    counts only grow and a tie goes to the count reached latest.  Both steps
    are chunked scans over the same arrival chunks.
    """
    users = visits.where(F.col("user").isNotNull()).select("seq", "user")
    per_user = ChunkedScan(users, ["user"], "seq", rows_per_chunk)
    counted = per_user.rows.withColumn("_n", F.count(F.lit(1)).over(per_user.running()))
    counted = per_user.carry(
        counted, [F.count(F.lit(1)).alias("n")],
        lambda by_key, earlier: [F.sum("n").over(earlier).alias("_cn")])
    counted = counted.select("seq", "user",
                             (F.col("_n") + F.coalesce("_cn", F.lit(0))).alias("n"))
    scan = ChunkedScan(counted, [], "seq", layout=per_user.layout)
    score = F.struct(F.col("n"), F.col("seq"), F.col("user"))
    rows = scan.rows.withColumn("_best", F.max(score).over(scan.running()))
    rows = scan.carry(rows, [F.max(score).alias("b")],
                      lambda by_key, earlier: [F.max("b").over(earlier).alias("_cb")])
    lead = F.greatest("_best", "_cb")
    return rows.select("seq", lead["user"].alias("leader"),
                       lead["n"].cast("bigint").alias("leader_visits"))


def sensor_jump_alarms(spark: SparkSession, folder: str) -> DataFrame:
    return jump_alarms(read_table(spark, folder, "sensor_readings"))


def sensor_alarm_rate_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return alarm_rate(read_table(spark, folder, "sensor_readings"))


def sensor_running_sum(spark: SparkSession, folder: str) -> DataFrame:
    return running_sum(read_table(spark, folder, "sensor_readings"))


def sensor_running_average(spark: SparkSession, folder: str) -> DataFrame:
    return running_average(read_table(spark, folder, "sensor_readings"))


def sensor_running_distinct_levels(spark: SparkSession, folder: str) -> DataFrame:
    return running_distinct_levels(read_table(spark, folder, "sensor_readings"))


def sensor_level_history(spark: SparkSession, folder: str) -> DataFrame:
    return level_history(read_table(spark, folder, "sensor_readings"))


def running_latest_visit(spark: SparkSession, folder: str) -> DataFrame:
    return running_latest(read_table(spark, folder, "visits"))


def running_most_active_user(spark: SparkSession, folder: str) -> DataFrame:
    return running_leader(read_table(spark, folder, "visits"))


_R = "WITH r AS (SELECT DISTINCT seq, id, vc FROM sensor_readings) "
_W = "(PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"

JUMP_ALARMS_SQL = _R + """
SELECT seq, id, vc,
       coalesce(abs(vc - lag(vc) OVER (PARTITION BY id ORDER BY seq)) > 10, false) AS alarm
FROM r"""

ALARM_RATE_SQL = """
WITH r AS (SELECT DISTINCT seq, id, vc, ts_ms FROM sensor_readings),
a AS (SELECT id, ts_ms,
             coalesce(abs(vc - lag(vc) OVER (PARTITION BY id ORDER BY seq)) > 10, false) AS alarm
      FROM r)
SELECT id, CAST(floor(ts_ms / 3600000) AS BIGINT) * 3600000 AS hour_start_ms, count(*) AS readings,
       count(*) FILTER (alarm) AS alarms, count(*) FILTER (alarm) / count(*) AS alarm_share
FROM a GROUP BY 1, 2"""

RUNNING_SUM_SQL = _R + f"""
SELECT seq, id, count(*) OVER {_W} AS readings,
       CAST(coalesce(sum(vc) OVER {_W}, 0) AS BIGINT) AS running_sum FROM r"""

RUNNING_AVERAGE_SQL = _R + f""", s AS (
  SELECT seq, id, sum(vc) OVER {_W} AS s, count(vc) OVER {_W} AS k FROM r)
SELECT seq, id, CASE WHEN k > 0 THEN CAST(trunc(s / k) AS BIGINT) END AS avg_trunc,
       CASE WHEN k > 0 THEN s / k END AS avg FROM s"""

DISTINCT_LEVELS_SQL = _R + f"""
SELECT seq, id, list_sort(list_distinct(list(vc) OVER {_W})) AS levels FROM r"""

LEVEL_HISTORY_SQL = _R + """
SELECT seq, id,
       list(vc) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS history
FROM r"""

_U = """WITH u AS (SELECT DISTINCT seq, "user", url, ts_ms FROM visits WHERE "user" IS NOT NULL) """
_UW = """(PARTITION BY "user" ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

RUNNING_LATEST_SQL = _U + f""", b AS (
  SELECT seq, "user", max(ts_ms) OVER {_UW} AS max_ts_ms,
         max(struct_pack(t := ts_ms, s := -seq, u := url)) OVER {_UW} AS best,
         first_value(url) OVER (PARTITION BY "user" ORDER BY seq) AS first_url FROM u)
SELECT seq, "user", max_ts_ms, -best.s AS latest_seq, best.u AS latest_url, first_url FROM b"""

RUNNING_LEADER_SQL = _U + f""", c AS (
  SELECT seq, "user", count(*) OVER {_UW} AS n FROM u),
m AS (SELECT seq, max(struct_pack(n := n, s := seq, u := "user")) OVER
             (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b FROM c)
SELECT seq, b.u AS leader, b.n AS leader_visits FROM m"""
