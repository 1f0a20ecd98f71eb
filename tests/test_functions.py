import datetime as dt

from pyspark.sql import functions as F

from tidepool.functions.text import jvm_trim, space_tokens, visit_json
from tidepool.functions.time import minute_bucket, window_start_ms
from tidepool.sources.feed import parse_feed


def test_window_start_floors_before_epoch(spark):
    df = spark.createDataFrame([(-1,), (0,), (9999,), (10000,)], "ts long")
    got = [r[0] for r in df.select(window_start_ms("ts", 10000)).collect()]
    assert got == [-10000, 0, 0, 10000]


def test_minute_bucket_is_utc_in_any_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 2, 0, 5, 59, tzinfo=dt.timezone.utc),)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
        assert df.select(minute_bucket("t")).first()[0] == "2026-03-02--00-05"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_trim_and_tokens(spark):
    df = spark.createDataFrame([("\t a b \n",)], "s string")
    assert df.select(jvm_trim("s")).first()[0] == "a b"
    assert df.select(space_tokens("s")).first()[0] == ["\t", "a", "b", "\n"]


def test_visit_json_key_order_and_nulls(spark):
    df = spark.createDataFrame([(5, None, "ü")], "ts_ms long, url string, user string")
    assert df.select(visit_json()).first()[0] == '{"ts":5,"user":"ü"}'


def test_feed_parse_reasons(spark):
    # Made-up feed lines covering each layout and each rejection.
    lines = [(1, "clicks", " ann ,/home,x, 1000 "), (2, "clicks", "ann,/home,x"),
             (3, "sensors", "s1,12x,1000"), (4, "app", "o-1,pay,12.5"),
             (5, "order_detail", "d1,,o-1,7,extra"), (6, "config", "1"),
             (7, "sensors", "s1;5;1000"), (8, "third_party", "o-1,pay,,+3000")]
    df = spark.createDataFrame(lines, "seq long, topic string, line string")
    got = {r.seq: r for r in parse_feed(df).collect()}
    assert 6 not in got
    assert got[1].user == "ann" and got[1].ts_ms == 1000 and got[1].reason is None
    assert got[2].reason == "too few fields"
    assert got[3].reason == "vc is not a 32-bit integer"
    assert got[4].reason == "ts is not a 64-bit integer"
    assert got[5].sku_name == "" and got[5].order_id == "o-1" and got[5].reason is None
    assert got[7].reason == "too few fields"
    assert got[8].provider == "" and got[8].ts_ms == 3000 and got[8].reason is None
