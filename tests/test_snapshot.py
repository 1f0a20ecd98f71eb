from tidepool.plans.snapshot import committed_versions, current_path, read_current, write_snapshot
from tidepool.session import run_folder, work_root


def test_versions_advance_and_reads_see_the_latest(spark):
    root = run_folder(spark, "snapshot-test")
    assert current_path(spark, root) is None
    write_snapshot(spark.range(3), root)
    first = read_current(spark, root)
    # The next version may read the current one: it is written to a new folder.
    write_snapshot(first.selectExpr("id * 10 AS id"), root)
    assert committed_versions(spark, root) == [1, 2]
    assert sorted(r.id for r in read_current(spark, root).collect()) == [0, 10, 20]


def test_work_root_comes_from_the_session(spark):
    assert work_root(spark) == spark.sparkContext.getConf().get("spark.checkpoint.dir").rstrip("/")
