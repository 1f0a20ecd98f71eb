import math

import pytest

from kv_model import replay
from tidepool.operators import keyspace as ks


@pytest.fixture
def model(spark, folder):
    cmds = spark.read.parquet(f"{folder}/kv_commands.parquet")
    return replay([tuple(r) for r in cmds.select("seq", "key", "op", "field", "value", "score").collect()])


@pytest.fixture
def live(spark, folder):
    return ks.live_commands(spark.read.parquet(f"{folder}/kv_commands.parquet"))


def test_strings(model, live):
    got = {r.key: (r.value, r.strlen, bytes(r.head)) for r in ks.string_report(live).collect()}
    want = {k: (v[1], len(v[1].encode()), v[1].encode()[:5])
            for k, v in model.items() if v[0] == "string"}
    assert got == want


def test_counters(model, live):
    got = {r.key: r.value for r in ks.counters(live).collect()}
    assert got == {k: int(v[1]) for k, v in model.items() if v[0] == "string" and v[2] == "incrby"}


def test_lists(model, live):
    got = {}
    for r in ks.list_elements(live).collect():
        got.setdefault(r.key, {})[r.pos] = r.value
    got = {k: [v[i] for i in range(len(v))] for k, v in got.items()}
    assert got == {k: v[1] for k, v in model.items() if v[0] == "list"}


def test_set_sizes(model, live):
    got = {r.key: (r.size, r.members) for r in ks.set_members(live).collect()}
    want = {k: (len(v[1]), sorted(v[1])) for k, v in model.items() if v[0] == "set"}
    assert got == want


@pytest.mark.parametrize("rows_per_chunk", [2, 1 << 20])
def test_sorted_sets_and_ranges(model, live, rows_per_chunk):
    got = {(r.key, r.member): (r.score, r.rank, r.rev_rank)
           for r in ks.sorted_sets(live, rows_per_chunk).collect()}
    want = {}
    for k, v in model.items():
        if v[0] == "zset":
            order = sorted(v[1].items(), key=lambda kv: (kv[1], kv[0].encode()))
            for i, (m, s) in enumerate(order):
                want[(k, m)] = (s, i, len(order) - 1 - i)
    assert got == want
    ranges = {r.key: r.in_range for r in ks.score_range_counts(live).collect()}
    assert ranges == {k: sum(80 <= s <= 90 for s in v[1].values())
                      for k, v in model.items() if v[0] == "zset"}


def test_hashes(model, live):
    got = {(r.key, r.field): r.value for r in ks.hashes(live).collect()}
    assert got == {(k, f): x for k, v in model.items() if v[0] == "hash" for f, x in v[1].items()}


def test_keyspace_summary(model, live):
    got = {r.key: (r.type, r.size) for r in ks.keyspace(live).collect()}
    want = {k: (v[0], len(v[1].encode()) if v[0] == "string" else len(v[1]))
            for k, v in model.items()}
    assert got == want


def test_set_difference(spark, live):
    pairs = spark.createDataFrame([("t:a", "t:b")], "key_a string, key_b string")
    cmds = spark.createDataFrame(
        [(1, "t:a", "sadd", m, None, None) for m in "12345"]
        + [(2, "t:b", "sadd", m, None, None) for m in "45678"],
        "seq long, key string, op string, field string, value string, score double")
    got = sorted(r.member for r in ks.set_difference(ks.live_commands(cmds), pairs).collect())
    assert got == ["1", "2", "3"]


def test_emptied_keys_large_numbers_and_odd_counts(spark):
    top = str(2**63 - 1)
    steps = [("a", "lpush", None, "x"), ("a", "set", None, "ignored"), ("a", "lpop", None, None),
             ("a", "set", None, "text"), ("a", "lpush", None, "ignored"),
             ("b", "sadd", "m", None), ("b", "spop", None, None), ("b", "lpush", None, "1"),
             ("b", "lpush", None, "2"), ("b", "hset", "f", "ignored"),
             ("c", "lpush", None, "x"), ("c", "set", None, "ignored"), ("c", "lrem", "0", "x"),
             ("d", "set", None, top), ("d", "incrby", None, "1"), ("d", "incrby", None, "-2"),
             ("e", "incrby", None, top), ("e", "incrby", None, top), ("e", "incrby", None, "-1"),
             *[("f", "lpush", None, v) for v in "xyxx"], ("f", "lrem", str(2**40), "x"),
             *[("g", "lpush", None, v) for v in "xyx"], ("g", "lrem", None, "x"), ("g", "lrem", "one", "x"),
             ("h", "sadd", "a", None), ("h", "sadd", "b", None), ("h", "spop", None, None)]
    rows = [(seq, *step, None) for seq, step in enumerate(steps)]
    live = ks.live_commands(spark.createDataFrame(
        rows, "seq long, key string, op string, field string, value string, score double"))
    want = replay(rows)
    assert {r.key: r.value for r in ks.strings(live).collect()} == \
        {k: v[1] for k, v in want.items() if v[0] == "string"} == \
        {"a": "text", "d": str(2**63 - 3), "e": str(2**63 - 2)}
    assert {r.key: r["items"] for r in ks.lists(live).collect()} == \
        {k: v[1] for k, v in want.items() if v[0] == "list"} == \
        {"b": ["2", "1"], "f": ["y"], "g": ["x", "y", "x"]}
    assert {r.key: set(r["items"]) for r in ks.sets(live).collect()} == \
        {k: v[1] for k, v in want.items() if v[0] == "set"}


def test_commands_fixture(spark):
    rows = [(1, "s:k", "set", None, "v1", None), (2, "s:k", "append", None, "v2", None),
            (3, "c:k", "incrby", None, "5", None),
            (4, "l:k", "lpush", None, "1", None), (5, "l:k", "lpush", None, "2", None),
            (6, "l:k", "lpush", None, "3", None), (7, "l:k", "lpush", None, "4", None),
            (8, "l:k", "lpush", None, "5", None), (9, "l:k", "lpop", None, None, None),
            (10, "l:k", "lrem", "1", "1", None),
            (11, "z:k", "zadd", "Java", None, 100.0), (12, "z:k", "zadd", "Scala", None, 80.0),
            (13, "z:k", "zadd", "Python", None, 90.0), (14, "z:k", "zadd", "Go", None, math.nan)]
    live = ks.live_commands(spark.createDataFrame(
        rows, "seq long, key string, op string, field string, value string, score double"))
    assert {r.key: (r.value, r.strlen) for r in ks.string_report(live).collect()} == \
        {"s:k": ("v1v2", 4), "c:k": ("5", 1)}
    assert [r.value for r in ks.list_elements(live).orderBy("pos").collect()] == ["4", "3", "2"]
    ranks = {r.member: r.rank for r in ks.sorted_sets(live).collect()}
    assert ranks == {"Scala": 0, "Python": 1, "Java": 2}


def test_increment_with_a_line_break_is_ignored(spark):
    # Made-up commands: the second increment is no integer.
    rows = [(1, "c:1", "incrby", None, "5", None), (2, "c:1", "incrby", None, "5\n", None)]
    commands = spark.createDataFrame(rows, "seq long, key string, op string, field string, value string, score double")
    assert [r.value for r in ks.counters(ks.live_commands(commands)).collect()] == [5]
