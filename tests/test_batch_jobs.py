import pytest

from compare import assert_same, duck
from tidepool.operators import cleaning, config, joins, keyed, reconcile, routing, tables, timers, wordcount
from tidepool.sources import feed

CASES = [
    (keyed.clicks_per_user, keyed.CLICKS_PER_USER_SQL),
    (keyed.latest_ts_with_first_fields, keyed.LATEST_TS_FIRST_URL_SQL),
    (keyed.latest_visit_per_user, keyed.LATEST_VISIT_SQL),
    (keyed.most_active_user, keyed.MOST_ACTIVE_SQL),
    (routing.hot_user_visits, routing.HOT_USER_SQL),
    (routing.user_field_lines, routing.FIELD_LINES_SQL),
    (routing.split_side_output, routing.SPLIT_SQL),
    (routing.custom_user_partitioning, routing.USER_PARTITION_SQL),
    (routing.connect_payment_streams, routing.CONNECT_PAYMENTS_SQL),
    (wordcount.text_word_count, wordcount.WORD_COUNT_SQL),
    (timers.processing_time_timers, timers.TIMERS_SQL),
    (feed.feed_line_ingest, feed.FEED_INGEST_SQL),
    (joins.order_window_join, joins.WINDOW_JOIN_SQL),
    (joins.order_interval_join, joins.INTERVAL_JOIN_SQL),
    (joins.order_basket_summary, joins.BASKET_SQL),
    (reconcile.payment_match_untimed, reconcile.UNTIMED_SQL),
    (reconcile.payment_reconcile_deadline, reconcile.DEADLINE_SQL),
    (reconcile.payment_status_by_provider, reconcile.BY_PROVIDER_SQL),
    (config.config_mode_asof, config.CONFIG_ASOF_SQL),
    (cleaning.visits_dedupe_redelivered, cleaning.DEDUPE_SQL),
    (tables.student_upsert, tables.UPSERT_SQL),
    (tables.student_delete, tables.DELETE_SQL),
    (tables.student_lookup, tables.LOOKUP_SQL),
    (tables.student_merge_changes, tables.MERGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    assert_same(job(spark, folder), duck(folder, sql))


def test_config_chunks(spark, folder):
    df = spark.read.parquet(f"{folder}/feed_lines.parquet")
    assert_same(config.config_asof(df, rows_per_chunk=3), duck(folder, config.CONFIG_ASOF_SQL))


def test_partition_index_is_physical(spark, folder):
    df = routing.partition_by_user(spark.read.parquet(f"{folder}/visits.parquet"))
    assert df.rdd.getNumPartitions() == 2
    parts = df.rdd.glom().map(lambda rows: {r.user == "kestrel" for r in rows}).collect()
    assert parts[0] <= {True} and parts[1] <= {False}


def test_only_wanted_columns_travel_to_the_partitions(spark, odd):
    df = routing.partition_by_user(spark.read.parquet(f"{odd}/visits.parquet"), columns=("seq",))
    assert df.columns == ["seq"] and df.rdd.getNumPartitions() == 2
    assert_same(routing.with_partition_index(df), duck(odd, routing.USER_PARTITION_SQL))


def test_tokens_edge_cases(spark):
    lines = spark.createDataFrame([(" a  b ",), ("",), ("   ",), (None,), ("x\ty",)], "value string")
    got = sorted((r.word, r["count"]) for r in wordcount.word_counts(lines).collect())
    assert got == [("", 3), ("a", 1), ("b", 1), ("x\ty", 1)]


def test_interval_bounds(spark):
    o = spark.createDataFrame([("o1", 5000)], "order_id string, ts_ms long")
    d = spark.createDataFrame([(f"d{t}", "sku", "o1", t) for t in (3000, 3001, 7999, 8000, 10000)],
                              "detail_id string, sku_name string, order_id string, ts_ms long")
    assert sorted(r.detail_ts_ms for r in joins.interval_join(o, d).collect()) == [3001, 7999]
    assert sorted(r.detail_ts_ms for r in joins.window_join(o, d).collect()) == [3000, 3001, 7999, 8000]


def _brute_one_to_one(app, tp, wait=5000):
    out = []
    by_order = {}
    for seq, oid, ts in app:
        by_order.setdefault(oid, []).append((ts, 0, seq))
    for seq, oid, ts in tp:
        by_order.setdefault(oid, []).append((ts, 1, seq))
    for oid, rows in by_order.items():
        waiting = {0: None, 1: None}
        for ts, side, seq in sorted(rows):
            for s in (0, 1):
                if waiting[s] is not None and waiting[s][0] + wait < ts:
                    out.append((oid, waiting[s][1] if s == 0 else None,
                                waiting[s][1] if s == 1 else None,
                                "third_party_missing" if s == 0 else "app_missing"))
                    waiting[s] = None
            other = waiting[1 - side]
            if other is not None:
                a, t = (seq, other[1]) if side == 0 else (other[1], seq)
                out.append((oid, a, t, "matched"))
                waiting[1 - side] = None
            else:
                waiting[side] = (ts, seq)
        for s in (0, 1):
            if waiting[s] is not None:
                out.append((oid, waiting[s][1] if s == 0 else None, waiting[s][1] if s == 1 else None,
                            "third_party_missing" if s == 0 else "app_missing"))
    return out


def test_one_to_one_against_brute_force(spark, folder):
    a = spark.read.parquet(f"{folder}/app_events.parquet")
    t = spark.read.parquet(f"{folder}/third_party_events.parquet")
    app = {(r.seq, r.order_id, r.ts_ms) for r in a.where("event_type = 'pay'").collect()}
    tp = {(r.seq, r.order_id, r.ts_ms) for r in t.collect()}
    assert_same(reconcile.one_to_one(a, t), _brute_one_to_one(app, tp))


def test_one_to_one_fixture(spark):
    schema_a = "seq long, order_id string, event_type string, ts_ms long"
    schema_t = "seq long, order_id string, event_type string, provider string, ts_ms long"
    a = spark.createDataFrame([(1, "o", "pay", 1000)], schema_a)
    t = spark.createDataFrame([(2, "o", "pay", "p", 2000), (3, "o", "pay", "p", 3000)], schema_t)
    got = {tuple(r) for r in reconcile.one_to_one(a, t).collect()}
    assert got == {("o", 1, 2, "matched"), ("o", None, 3, "app_missing")}
    a2 = spark.createDataFrame([(1, "o", "pay", 1000), (2, "o", "pay", 2000)], schema_a)
    t2 = spark.createDataFrame([(3, "o", "pay", "p", 3000)], schema_t)
    assert [tuple(r) for r in reconcile.one_to_one(a2, t2).collect()] == [("o", 2, 3, "matched")]


def test_one_to_one_across_time_chunks(spark, folder):
    a = spark.read.parquet(f"{folder}/app_events.parquet")
    t = spark.read.parquet(f"{folder}/third_party_events.parquet")
    app = {(r.seq, r.order_id, r.ts_ms) for r in a.where("event_type = 'pay'").collect()}
    tp = {(r.seq, r.order_id, r.ts_ms) for r in t.collect()}
    assert_same(reconcile.one_to_one(a, t, rows_per_chunk=3), _brute_one_to_one(app, tp))
