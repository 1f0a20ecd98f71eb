import time

from pyspark.sql import functions as F

from compare import assert_same
from streams import split_by_seq
from tidepool.operators import lateness, windows
from tidepool.sources.tables import read_table_stream
from tidepool.streaming import windows as sw


def _on_time(spark, folder):
    visits = spark.read.parquet(f"{folder}/visits.parquet")
    classes = lateness.classify(visits, columns=["user", "url"])
    return classes.where(F.col("class") == "on_time").select("seq", "user", "url", "ts_ms")


def _stream(spark, path, schema):
    return read_table_stream(spark, path, "visits", max_files_per_trigger=1, schema=schema)


def test_url_views_with_restart(spark, folder):
    path, schema, write = split_by_seq(spark, folder, "visits", 4)
    write(0)
    write(1)
    job = sw.url_views_job(spark)
    job.run(_stream(spark, path, schema), end_of_input=False)
    write(2)
    write(3)
    again = sw.url_views_job(spark, root=job.job.root)
    got = again.run(_stream(spark, path, schema))
    assert_same(got, windows.url_views(_on_time(spark, folder)).collect())


def test_top_urls_and_visitors(spark, folder):
    path, schema, write = split_by_seq(spark, folder, "visits", 3)
    for i in range(3):
        write(i)
    kept = _on_time(spark, folder)
    assert_same(sw.top_urls_job(spark).run(_stream(spark, path, schema)),
                windows.top_urls(kept).collect())
    assert_same(sw.unique_visitors_job(spark).run(_stream(spark, path, schema)),
                windows.unique_visitors(kept).collect())


def test_late_counts(spark, folder):
    path, schema, write = split_by_seq(spark, folder, "visits", 3)
    for i in range(3):
        write(i)
    counts, late = sw.LateWindowCounts(spark).run(_stream(spark, path, schema))
    visits = spark.read.parquet(f"{folder}/visits.parquet")
    classes = lateness.classify(visits, columns=["user", "url"])
    assert_same(counts, lateness.counts_with_lateness(classes).collect())
    assert_same(late, lateness.too_late(classes).collect())


def test_registered_jobs(spark, small):
    assert_same(sw.url_views_stream(spark, small), windows.url_views(_on_time(spark, small)).collect())


def test_files_out_of_order(spark, odd):
    path, schema, write = split_by_seq(spark, odd, "visits", 3)
    for i in (2, 0, 1):
        write(i)
        time.sleep(1.1)  # Files are read in the order of their times, which have whole seconds.
    kept = _on_time(spark, odd)
    assert_same(sw.url_views_job(spark).run(_stream(spark, path, schema)), windows.url_views(kept).collect())
    assert_same(sw.top_urls_job(spark).run(_stream(spark, path, schema)), windows.top_urls(kept).collect())
    assert_same(sw.unique_visitors_job(spark).run(_stream(spark, path, schema)), windows.unique_visitors(kept).collect())
    counts, late = sw.LateWindowCounts(spark).run(_stream(spark, path, schema))
    classes = lateness.classify(spark.read.parquet(f"{odd}/visits.parquet"), columns=["user", "url"])
    assert_same(counts, lateness.counts_with_lateness(classes).collect())
    assert_same(late, lateness.too_late(classes).collect())
