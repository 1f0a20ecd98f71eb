import math

from compare import assert_same, duck
from tidepool.operators import families


def test_family_load(spark, folder):
    df = families.family_table_load(spark, folder)
    assert df.columns == ["row_key", "info", "contact", "stats"]
    assert_same(df, duck(folder, families.FAMILY_LOAD_SQL))


def test_family_replace(spark, folder):
    df = families.family_replace(spark, folder)
    assert df.columns == ["row_key", "info", "stats", "audit"]
    loaded = {r.row_key: r for r in families.family_table_load(spark, folder).collect()}
    rows = df.collect()
    assert len(rows) == len(loaded)
    for r in rows:
        assert r.info == loaded[r.row_key].info and r.stats == loaded[r.row_key].stats
        assert r.audit == {}


def test_validation():
    import pytest
    with pytest.raises(ValueError):
        families.validate("", ["info"])
    with pytest.raises(ValueError):
        families.validate("t", [])


def test_lifecycle(spark, folder):
    got = [(r.action, r.outcome) for r in families.namespace_table_lifecycle(spark, folder).orderBy("step").collect()]
    assert got == [("validate", "rejected"), ("validate", "rejected"),
                   ("create_namespace", "created"), ("create_namespace", "exists"),
                   ("create_table", "created"), ("create_table", "exists"),
                   ("drop_table", "dropped"), ("drop_table", "absent")]
