"""Unpaid-order alerts against reference SQL, in one run and over several restarts."""

import os

from compare import assert_same, duck
from streams import split_by_seq

from tidepool.session import run_folder
from tidepool.sources.tables import read_table_stream
from tidepool.streaming import alerts
from tidepool.streaming.alerts import ALERTS_SQL, UnpaidOrderAlerts, unpaid_order_alerts_stream
from tidepool.streaming.groups import hash_group


def test_alerts_of_all_events(spark, folder):
    got = unpaid_order_alerts_stream(spark, folder)
    assert_same(got, duck(folder, ALERTS_SQL), ["order_id", "created_ms", "decided_seq"])


def test_alerts_appear_early_and_survive_restarts(spark, odd):
    events, schema, write = split_by_seq(spark, odd, "app_events", 6)
    root = run_folder(spark, "alerts-test")
    seen = []
    for i in range(0, 6, 2):
        write(i)
        write(i + 1)
        stream = read_table_stream(spark, events, "app_events", 1, schema)
        seen.append(UnpaidOrderAlerts(spark, root=root).run(stream).count())
    assert 0 < seen[0] < seen[1] < seen[2]
    assert_same(UnpaidOrderAlerts(spark, root=root).alerts(), duck(odd, ALERTS_SQL))
    assert len(os.listdir(f"{root}/alerts")) >= 6


def test_orders_that_share_a_state_entry(spark, odd, monkeypatch):
    monkeypatch.setattr(alerts, "hash_group", lambda key: hash_group(key, 2))
    assert_same(unpaid_order_alerts_stream(spark, odd), duck(odd, ALERTS_SQL))
