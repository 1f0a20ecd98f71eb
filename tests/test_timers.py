"""Timers in batch and in a running stream."""

import time

from compare import assert_same, duck
from streams import split_by_seq

from tidepool.operators import timers
from tidepool.sources.tables import read_table, read_table_stream
from tidepool.streaming.timers import VisitTimers


def test_visits_pass_unchanged(spark, odd, tmp_path):
    visits = read_table(spark, odd, "visits")
    fired = timers.pass_on_with_timers(visits, str(tmp_path / "visits"))
    assert_same(fired, duck(odd, timers.TIMERS_SQL))
    passed = spark.read.parquet(str(tmp_path / "visits"))
    assert passed.exceptAll(visits).count() == visits.exceptAll(passed).count() == 0


def test_timers_fire_by_the_clock(spark, small):
    visits, schema, write = split_by_seq(spark, small, "visits", 2)
    write(0)
    job = VisitTimers(spark, delay_ms=1_000)
    queries = job.start(read_table_stream(spark, visits, "visits", schema=schema), every="500 milliseconds")
    users = {r.user for r in users_of(spark, visits)}
    end = time.time() + 60
    while time.time() < end:  # No visit arrives any more; only the clock can fire the timers.
        if queries[1].lastProgress and {r.user for r in fired_rows(job)} == users:
            break
        time.sleep(1)
    for query in queries:
        query.stop()
        assert query.exception() is None
    fired = fired_rows(job)
    assert {r.user for r in fired} == users and len(fired) == len(users)
    assert all(0 <= r.fired_ms - r.fire_ms < 60_000 for r in fired)
    assert job.output("visits").count() == spark.read.parquet(visits).count()


def users_of(spark, folder):
    return spark.read.parquet(folder).where("user is not null").select("user").distinct().collect()


def fired_rows(job):
    try:
        return job.output("fired").collect()
    except Exception as missing:
        if "PATH_NOT_FOUND" in str(missing) or "UNABLE_TO_INFER_SCHEMA" in str(missing):
            return []
        raise
