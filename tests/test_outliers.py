"""Wild readings against reference SQL, and the cleaned table that is left."""

import os

from compare import assert_same, duck

from tidepool.operators import outliers
from tidepool.plans.snapshot import read_current


def test_wild_readings_go_and_all_others_stay(spark, folder, tmp_path):
    root = os.path.join(tmp_path, "clean")
    wild = outliers.sensor_outlier_readings(spark, folder, root)
    assert_same(wild, duck(folder, outliers.OUTLIERS_SQL))
    assert_same(read_current(spark, root).select("seq", "id", "vc"), duck(
        folder, f"SELECT DISTINCT seq, id, vc FROM sensor_readings WHERE seq NOT IN "
                f"(SELECT seq FROM ({outliers.OUTLIERS_SQL}))"))


def test_a_steady_sensor_has_no_spread(spark):
    rows = [(i, None if i % 2 else "a", v) for i, v in enumerate([5, 1, 5, 1, 5, 1, 6, None, 5, 1])]
    judged = outliers.judged_readings(spark.createDataFrame(rows, "seq long, id string, vc int"))
    assert [(r.seq, r.median, r.spread) for r in judged.filter("wild").collect()] == [(6, 5, 0)]
    assert judged.count() == len(rows)
