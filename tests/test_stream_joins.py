import os
import tempfile

from compare import assert_same, duck
from streams import split_by_seq
from tidepool.operators import joins, reconcile, wordcount
from tidepool.sources.tables import read_table_stream
from tidepool.streaming import joins as sj
from tidepool.streaming import reconcile as sr
from tidepool.streaming import wordcount as swc
from tidepool.streaming.groups import hash_group


def _payments(spark, folder, parts, order="seq"):
    """A function that opens both payment streams, and one that lets part i of both arrive."""
    ap, asch, aw = split_by_seq(spark, folder, "app_events", parts, order)
    tp, tsch, tw = split_by_seq(spark, folder, "third_party_events", parts, order)

    def streams():
        return (read_table_stream(spark, ap, "app_events", 1, asch),
                read_table_stream(spark, tp, "third_party_events", 1, tsch))
    return streams, aw, tw


def _one_to_one(spark, folder):
    return reconcile.one_to_one(spark.read.parquet(f"{folder}/app_events.parquet"),
                                spark.read.parquet(f"{folder}/third_party_events.parquet")).collect()


def test_payment_streams_with_restart(spark, folder):
    streams, app, third_party = _payments(spark, folder, 2)
    app(0)
    third_party(1)
    jobs = [sr.PaymentStreams(spark, rule) for rule in (sr.every_pair, sr.one_to_one_pairs)]
    for job in jobs:
        job.run(*streams(), end_of_input=False)
    app(1)
    third_party(0)
    for job, expected in zip(jobs, (duck(folder, reconcile.DEADLINE_SQL), _one_to_one(spark, folder))):
        again = sr.PaymentStreams(spark, job.rule, root=job.root)
        assert_same(again.run(*streams()), expected)


def test_payment_streams_report_as_time_passes(spark, folder):
    # Each side arrives in event-time order, so no row is later than the
    # watermark and reporting early stays exact.
    streams, app, third_party = _payments(spark, folder, 4, order="ts_ms")
    for i in range(4):
        app(i)
        third_party(i)
    for rule, expected in ((sr.every_pair, duck(folder, reconcile.DEADLINE_SQL)),
                           (sr.one_to_one_pairs, _one_to_one(spark, folder))):
        job = sr.PaymentStreams(spark, rule, allowed_lateness_ms=0)
        assert_same(job.run(*streams()), expected)
        assert job.reported().where("status = 'matched'").count() > 0
        assert job.reported().where("status <> 'matched'").count() > 0


def test_payment_orders_that_share_a_state_entry(spark, odd, monkeypatch):
    monkeypatch.setattr(sr, "hash_group", lambda key: hash_group(key, 2))
    assert_same(sr.payment_reconcile_stream(spark, odd), duck(odd, reconcile.DEADLINE_SQL))


def test_one_to_one_orders_that_share_a_state_entry(spark, odd, monkeypatch):
    monkeypatch.setattr(sr, "hash_group", lambda key: hash_group(key, 2))
    assert_same(sr.payment_one_to_one_stream(spark, odd), _one_to_one(spark, odd))


def test_interval_join_stream(spark, folder):
    o_path, o_schema, ow = split_by_seq(spark, folder, "order_info", 2, order="ts_ms")
    d_path, d_schema, dw = split_by_seq(spark, folder, "order_detail", 2, order="ts_ms")
    for i in range(2):
        ow(i)
        dw(i)
    pairs = sj.interval_join_stream(read_table_stream(spark, o_path, "order_info", 1, o_schema),
                                    read_table_stream(spark, d_path, "order_detail", 1, d_schema))
    got = sj.run_to_files(pairs, tempfile.mkdtemp(prefix="ij-"))
    assert_same(got.select(*sj.PAIR_COLUMNS), duck(folder, joins.INTERVAL_JOIN_SQL))


def test_word_count_stream_from_text_files(spark, folder):
    lines = [r.value for r in spark.read.parquet(f"{folder}/text_lines.parquet").orderBy("line_id").collect()]
    path = tempfile.mkdtemp(prefix="words-")
    third = len(lines) // 3 + 1
    for i in range(3):
        with open(os.path.join(path, f"part-{i}.txt"), "w", encoding="utf-8") as f:
            f.write("\n".join(lines[i * third:(i + 1) * third]) + "\n")
    got = swc.StreamingWordCount(spark).run(swc.text_folder_stream(spark, path))
    expected = duck(folder, wordcount.WORD_COUNT_SQL)
    assert_same(got, expected)


def test_word_count_stream_registered(spark, small):
    assert_same(swc.text_word_count_stream(spark, small), duck(small, wordcount.WORD_COUNT_SQL))
