"""Sessions, funnels, baskets, series and histories against reference SQL."""

import math
import os

import pytest
from compare import assert_same, duck

from tidepool.operators import baskets, orders, purchases, series, sessions, tables, wordcount
from tidepool.sources.tables import read_table

JOBS = [(sessions.user_sessions, sessions.USER_SESSIONS_SQL), (sessions.purchase_funnel, sessions.FUNNEL_SQL),
        (sessions.page_transitions, sessions.TRANSITIONS_SQL),
        (baskets.products_bought_together, baskets.TOGETHER_SQL),
        (series.sensor_minute_series, series.MINUTE_SERIES_SQL), (tables.student_history, tables.HISTORY_SQL)]


@pytest.mark.parametrize("job, sql", JOBS, ids=lambda v: getattr(v, "__name__", ""))
def test_job(spark, folder, job, sql):
    assert_same(job(spark, folder), duck(folder, sql))


def test_sessions_cross_chunks(spark, odd):
    visits = sessions.with_sessions(read_table(spark, odd, "visits"), rows_per_chunk=97)
    assert_same(sessions.summarise_sessions(visits), duck(odd, sessions.USER_SESSIONS_SQL))
    assert_same(sessions.transitions(visits, rows_per_chunk=53), duck(odd, sessions.TRANSITIONS_SQL))


def test_history_crosses_chunks_and_ends_in_the_merged_table(spark, odd):
    base, changes = (read_table(spark, odd, t) for t in ("students", "student_changes"))
    got = tables.history(base, changes, rows_per_chunk=20)
    assert_same(got, duck(odd, tables.HISTORY_SQL))
    assert_same(got.where("valid_to_seq is null").select("id", "name", "addr"), duck(odd, tables.MERGE_SQL))


def test_large_baskets_are_cut(spark, odd):
    assert_same(baskets.frequent_pairs(read_table(spark, odd, "order_detail"), block=3), duck(odd, baskets.TOGETHER_SQL))


def test_pairs_of_the_largest_basket_are_not_listed(spark, monkeypatch):
    # Made-up orders: one holds 40 products, of which two others hold two each.
    rows = [("big", f"p{i}") for i in range(40)] + [("x", "p1"), ("x", "p2"), ("y", "p3"), ("y", "p4")] + [
        (f"single-{i}", f"p{i}") for i in range(40)]
    listed, real = [], baskets.pairs_by_basket
    monkeypatch.setattr(baskets, "pairs_by_basket", lambda *a: listed.append(real(*a)) or listed[-1])
    got = baskets.frequent_pairs(spark.createDataFrame(rows, "order_id string, sku_name string"))
    assert sorted(r[:5] for r in got.collect()) == [("p1", "p2", 2, 3, 3), ("p3", "p4", 2, 3, 3)]
    assert listed[0].count() == 2


def test_order_timeline(spark, folder):
    assert_same(orders.order_timeline(spark, folder), duck(folder, orders.TIMELINE_SQL))


def log_loss(rows, probability=None):
    p = [min(max(probability if probability is not None else r.probability, 1e-6), 1 - 1e-6) for r in rows]
    return -sum(math.log(q if r.purchased else 1 - q) for r, q in zip(rows, p)) / len(rows)


def test_purchase_scores_beat_the_share_of_earlier_days(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    all_sessions = purchases.labelled_sessions(sessions.with_sessions(read_table(spark, folder, "visits"))).collect()
    latest = max(r.day for r in all_sessions)
    earlier = [r.purchased for r in all_sessions if r.day < latest]
    scored = purchases.session_purchase_model(spark, folder).collect()
    assert sorted((r.user, r.session_start_ms, r.purchased) for r in scored) == sorted(
        (r.user, r.session_start_ms, r.purchased) for r in all_sessions if r.day == latest)
    assert sum(earlier) >= 30 and log_loss(scored) < log_loss(scored, sum(earlier) / len(earlier))


def test_one_day_has_no_scores(spark, small, tmp_path):
    day = read_table(spark, small, "visits").where("ts_ms < 1772409600000 + 86400000")
    day.write.parquet(str(tmp_path / "visits.parquet"))
    assert purchases.session_purchase_model(spark, str(tmp_path)).count() == 0


def test_word_weights_of_files(spark, tmp_path):
    # Made-up notes; a carriage return is part of a word and ends no line.
    for name, text in {"a 1": "sea  sea\r tide \n\n", "007": "sea\n", "empty": " \n"}.items():
        (tmp_path / f"file={name}").mkdir()
        (tmp_path / f"file={name}" / "part.txt").write_bytes(text.encode())
    got = {(r.file, r.word): (r["count"], round(r.weight, 6)) for r in wordcount.word_weights(
        wordcount.read_named_text_files(spark, str(tmp_path))).collect()}
    alone = round(math.log(2), 6)
    assert got == {("a 1", "sea"): (1, 0), ("a 1", ""): (2, 2 * alone), ("a 1", "sea\r"): (1, alone),
                   ("a 1", "tide"): (1, alone), ("007", "sea"): (1, 0)}
