import pytest

from compare import assert_same, duck
from tidepool.plans.prefix import CHUNK, ChunkedScan
from tidepool.operators import lateness as lt
from tidepool.operators import running as rn

SENSOR_CASES = [
    (rn.jump_alarms, rn.JUMP_ALARMS_SQL),
    (rn.running_sum, rn.RUNNING_SUM_SQL),
    (rn.running_average, rn.RUNNING_AVERAGE_SQL),
    (rn.running_distinct_levels, rn.DISTINCT_LEVELS_SQL),
    (rn.level_history, rn.LEVEL_HISTORY_SQL),
]
VISIT_CASES = [
    (rn.running_latest, rn.RUNNING_LATEST_SQL),
    (rn.running_leader, rn.RUNNING_LEADER_SQL),
    (lt.watermarks, lt.WATERMARK_SQL),
]


# Small chunks force every carry path across many arrival chunks.
@pytest.mark.parametrize("rows_per_chunk", [7, 1 << 20])
@pytest.mark.parametrize("fn,sql", SENSOR_CASES, ids=[c[0].__name__ for c in SENSOR_CASES])
def test_sensor_scans(spark, folder, fn, sql, rows_per_chunk):
    df = spark.read.parquet(f"{folder}/sensor_readings.parquet")
    assert_same(fn(df, rows_per_chunk=rows_per_chunk), duck(folder, sql))


@pytest.mark.parametrize("rows_per_chunk", [5, 1 << 20])
@pytest.mark.parametrize("fn,sql", VISIT_CASES, ids=[c[0].__name__ for c in VISIT_CASES])
def test_visit_scans(spark, folder, fn, sql, rows_per_chunk):
    df = spark.read.parquet(f"{folder}/visits.parquet")
    assert_same(fn(df, rows_per_chunk=rows_per_chunk), duck(folder, sql))


@pytest.mark.parametrize("job,sql", [
    (rn.sensor_alarm_rate_hourly, rn.ALARM_RATE_SQL),
    (lt.late_row_classes, lt.LATE_CLASSES_SQL),
    (lt.late_window_counts, lt.LATE_COUNTS_SQL),
    (lt.too_late_rows, lt.TOO_LATE_SQL),
    (lt.watermark_audit, lt.WATERMARK_SQL),
])
def test_lateness_jobs(spark, folder, job, sql):
    assert_same(job(spark, folder), duck(folder, sql))


def test_sensor_fixture(spark):
    rows = [(1, "s1", 10), (2, "s1", 20), (3, "s1", 31), (4, "s1", 20), (5, "s2", -7), (6, "s2", 0)]
    df = spark.createDataFrame(rows, "seq long, id string, vc int")
    alarms = {r.seq: r.alarm for r in rn.jump_alarms(df, rows_per_chunk=2).collect()}
    assert alarms == {1: False, 2: False, 3: True, 4: True, 5: False, 6: False}
    avg = {r.seq: (r.avg_trunc, r.avg) for r in rn.running_average(df, rows_per_chunk=2).collect()}
    assert avg[4] == (20, 20.25) and avg[6] == (-3, -3.5)
    hist = {r.seq: r.history for r in rn.level_history(df, n=None, rows_per_chunk=2).collect()}
    assert hist[4] == [10, 20, 31, 20]


def test_late_fixture(spark):
    ts = [1000, 10000, 2000, 14999, 3000, 15000, 4000]
    df = spark.createDataFrame([(i + 1, "u", "/a", t) for i, t in enumerate(ts)],
                               "seq long, user string, url string, ts_ms long")
    got = {r.seq: r["class"] for r in lt.classify(df, rows_per_chunk=2).collect()}
    assert got == {1: "on_time", 2: "on_time", 3: "late_accepted", 4: "on_time",
                   5: "late_accepted", 6: "on_time", 7: "too_late"}


def test_a_far_off_value_leaves_other_chunks_small(spark):
    rows = spark.range(1000).union(spark.range(10**15, 10**15 + 1)).toDF("seq")
    scan = ChunkedScan(rows, [], "seq", rows_per_chunk=10)
    sizes = [r["count"] for r in scan.rows.groupBy(CHUNK).count().collect()]
    assert sum(sizes) == 1001 and max(sizes) <= 40
