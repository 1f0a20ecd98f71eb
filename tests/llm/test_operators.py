"""Each operator against a brute-force version, an exact round trip or known labels.

All texts are made up for the tests.
"""

import base64
import hashlib
import json
import random
import re
import time
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from tidepool.llm import (bpe, decontamination, quality_rules, simhash, substring_dedup,
                          token_counts, tool_calls, warc, weak_labels)
from tidepool.llm.common import stored
from tidepool.session import run_folder

WORD = r"[^\x20\x09-\x0D]+"
ODD = [None, "", " \n\t", "a", "a b", "x\n\nx\nx", "é É ñ", "<|endoftext|> a<|endoftext|>", "same text here",
       "same text here"]


def made_up_texts(seed=1, n=80):
    rng = random.Random(seed)
    words = ["the", "The", "of", "sea", "é", "tide!", "#", "10", "pool,", "\n", "don't", "  "]
    texts = [" ".join(rng.choices(words, k=rng.choice([3, 20, 150]))) for _ in range(n)]
    return ODD + texts + texts[:5] + [texts[-1] + " end", "long " * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", -1) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string, doc int").repartition(5)


def test_quality_measurements(docs):
    for r in quality_rules.rule_ledger(docs).collect():
        text = made_up_texts()[r.doc_id] or ""
        words = re.findall(WORD, text)
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(WORD, x)]
        assert r[1:4] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(covered))


def test_ablations_match_the_ledger(docs):
    bits = [r.failed for r in quality_rules.rule_ledger(docs).collect()]
    for r in quality_rules.ablations(quality_rules.rule_ledger(docs)).collect():
        bit = 1 << quality_rules.RULES.index(r.rule)
        assert (r.failed, r.only_rule) == (sum(b & bit > 0 for b in bits), bits.count(bit))


def test_near_duplicates(docs):
    def simple(text):
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        found = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in found]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [simple(t) for t in made_up_texts()]
    lead = list(range(len(prints)))
    for _ in prints:
        lead = [min(lead[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    rows = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in rows} == {
        i: x for i, x in enumerate(zip(prints, lead))}
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(lead)


def test_bk_tree_finds_all_within_radius():
    rng = random.Random(2)
    values = {rng.getrandbits(12) for _ in range(400)}
    tree = simhash.BKTree()
    for v in values:
        tree.add(v)
    for v in values:
        assert set(tree.within(v, 2)) == {w for w in values if (v ^ w).bit_count() <= 2}


def test_benchmark_phrases(spark, docs):
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    words_of = lambda t: re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    items = [(1, made_up_texts()[30]), (2, "pool"), (3, None), (4, "absent word"), (5, "É ñ")]
    phrases = {}
    for item, text in items:
        w = words_of(text)
        for i in range(max(1, len(w) - 4) if w else 0):
            phrases.setdefault(tuple(w[i:i + 5]), set()).add(str(item))
    want = {}
    for d, text in enumerate(made_up_texts()):
        w, hit, found = words_of(text), set(), set()
        for n in {len(p) for p in phrases}:
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in phrases:
                    hit |= set(range(i, i + n))
                    found |= phrases[tuple(w[i:i + n])]
        if hit:
            want[d] = (len(hit), sorted(found))
    got = decontamination.contamination(docs, spark.createDataFrame(items, "item_id long, text string"), 5)
    assert {r.doc_id: (r.n_hit, r["items"]) for r in got.collect()} == want


def test_terms_near_each_other(spark, docs):
    pairs = [("the", "sea"), ("sea", "sea"), ("pool", "tide"), ("é", "absent")]
    words = {d: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
             for d, t in enumerate(made_up_texts())}
    terms = spark.createDataFrame([(t,) for p in pairs for t in p], "term string")
    index = decontamination.build_index(docs, terms)
    for distance in (1, 4):
        want = sorted((a, b, d, i, j) for a, b in pairs for d, w in words.items() for i, x in enumerate(w) if x == a
                      for j in range(max(0, i - distance), min(len(w), i + distance + 1)) if j != i and w[j] == b)
        got = decontamination.proximity_matches(
            index, spark.createDataFrame(pairs, "left string, right string"), distance)
        assert want and sorted(map(tuple, got.collect())) == want


def test_tokens_equal_the_library(docs):
    definition = bpe.tokenizer_json()
    library = Tokenizer.from_str(definition)
    texts = [t or "" for t in made_up_texts()]
    want = {i: library.encode(t, add_special_tokens=False).ids for i, t in enumerate(texts)}
    assert {r.doc_id: (r.ids, r.decoded) for r in bpe.encode_decode(docs, definition).collect()} == {
        i: (ids, texts[i]) for i, ids in want.items()}
    for r in token_counts.token_counts(docs, definition, 20).collect():
        assert (r.n_bytes, r.n_tokens) == (len(texts[r.doc_id].encode()), len(want[r.doc_id]))
        assert len(library.encode(texts[r.doc_id][:r.fit_chars], add_special_tokens=False).ids) <= 20


def test_unsplit_stretches_are_joined_exactly():
    codec = bpe.Codec(bpe.tokenizer_json(), leaf_chars=50)
    rng = random.Random(4)
    for text in ("a" * 999, "".join(rng.choices("theraing", k=3000)), "日本語" * 300, " " * 333 + "x"):
        (ids, decoded), = codec.encode([text])
        assert ids.tolist() == codec.library.encode(text, add_special_tokens=False).ids and decoded == text


def test_repeated_passages(docs):
    texts = [(t or "").encode() for t in made_up_texts()]
    often = Counter(t[i:i + 30] for t in texts for i in range(len(t) - 29))
    for r in substring_dedup.without_repeats(docs, 30).collect():
        text = texts[r.doc_id]
        gone = set()
        for i in range(len(text) - 29):
            if often[text[i:i + 30]] > 1:
                gone |= set(range(i, i + 30))
        assert r.kept == bytes(b for i, b in enumerate(text) if i not in gone)


def test_windows_of_long_texts_have_one_anchor_each(monkeypatch):
    monkeypatch.setattr(substring_dedup, "WINDOWS_AT_ONCE", 50)
    text, roller = bytes(random.Random(5).choices(b"abc", k=1010)), substring_dedup.Roller()
    hashes = roller.hashes(np.frombuffer(text, np.uint8), 15) >> np.uint64(substring_dedup.POSITION_BITS)
    want = {}
    for i in range(len(text) - 29):
        want.setdefault(i + int(np.argmin(hashes[i:i + 16])), []).append(i)
    assert [a[2:] for a in substring_dedup.anchors(text, 30, roller)] == [
        (p, x[0], x[-1]) for p, x in want.items()]


def test_long_texts_lose_only_what_repeats(spark):
    text = random.Random(6).randbytes(1_200_000).hex()
    again = text[1_048_000:1_049_000]
    rows = spark.createDataFrame([(1, text), (2, f"<{again}>")], "doc_id long, text string")
    got = {r.doc_id: r for r in substring_dedup.without_repeats(rows).collect()}
    assert [tuple(s) for s in got[1].removed] == [(1_048_000, 1_049_000)] and got[2].kept == b"<>"


def test_archives_read_back_through_the_index(spark):
    html = ["<p>one</p>", None, "", "<p>one</p>", "é" * 5000, "<p>one</p>"]
    rows = [(i, u, h) for i, (u, h) in enumerate(zip(["http://b.a.com/x y", None, "//", "http://a.com", "x", "x"], html))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = run_folder(spark, "test-archives")
    captures = warc.write_archives(pages, folder)
    places = warc.look_up(captures, warc.write_index(captures, folder), folder)
    got = {r.page_id: r for r in warc.read_records(places, folder).collect()}
    for i, h in enumerate(html):
        data, last = (h or "").encode(), max(j for j, x in enumerate(html) if (x or "") == (h or ""))
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert got[i][2:6] == (len(data), digest, "response" if i == last else "revisit", None if i == last else last)
        assert got[i].payload == (data if i == last else b"")


def test_tool_calls(spark):
    schemas = {"f": {"properties": {"n": {"type": "integer"}}, "required": ["n"], "additionalProperties": False}}
    use = lambda c: json.dumps({"n": {"$result": c}})
    calls = [(1, 0, "a", "f", '{"n": 1}'), (1, 0, "a", "f", '{"n": 1}'), (1, 2, "b", "f", use("a")),
             (1, 4, "c", "f", use("d")), (1, 5, "d", "f", use("c")), (1, 6, "e", "f", '{"n": "1"}'),
             (1, 7, "g", None, "{"), (2, 0, "a", "f", '{"n": 2}'), (None, 0, None, None, None)]
    results = [(1, 1, "a", 'say "x"'), (1, 3, "b", None), (9, 1, "z", "alone")]
    got = tool_calls.link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, tool string, arguments string"),
        spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string"), schemas)
    rows = {(r.conv_id, r.call_id): r for r in got.collect()}
    assert {k: (r.level, r.status) for k, r in rows.items()} == {
        (1, "a"): (0, "linked"), (1, "b"): (1, "linked"), (1, "c"): (None, "no order"),
        (1, "d"): (None, "no order"), (1, "e"): (0, "n is not of type integer"),
        (1, "g"): (0, "arguments are not JSON"), (2, "a"): (0, "no result")}
    assert rows[1, "a"].line == '{"arguments":{"n":1},"id":"a","result":"say \\"x\\"","tool":"f"}'


def test_tool_calls_with_odd_arguments_and_a_long_chain(spark):
    schemas = {"f": {"properties": {"n": {"type": ["integer", "null"]}}}, "g": {"additionalProperties": False}}
    odd = {'{"n": null}': "linked", '{"n": 2.0}': "linked", '{"n": "2"}': "n is not of type integer or null",
           '{"m": "\\ud800"}': "linked", '{"n": NaN}': "arguments are not JSON", '{"n": 1e999}': "arguments are not JSON",
           '{"m": {"$result": "\\udfff"}}': "no order"}
    calls = [(1, i, f"c{i}", "f", text) for i, text in enumerate(odd)] + [(1, 90, "s", "g", '{"\\ud800": 1}')]
    calls += [(2, i, f"c{i}", "f", json.dumps({"m": {"$result": f"c{i - 1}"}} if i else {})) for i in range(12)]
    results = [(c[0], c[1], c[2], "done") for c in calls]
    got = tool_calls.link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, tool string, arguments string"),
        spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string"), schemas).collect()
    rows = {(r.conv_id, r.call_id): r for r in got}
    assert [rows[1, f"c{i}"].status for i in range(len(odd))] == list(odd.values())
    assert rows[1, "c3"].line.startswith('{"arguments":{"m":"\\ud800"}') and rows[1, "s"].status == "unexpected \\ud800"
    assert all((rows[2, f"c{i}"].level, rows[2, f"c{i}"].status) == (i, "linked") for i in range(12))


def test_weak_labels_find_held_out_junk(spark, data_root):
    scores = weak_labels.document_scores(spark, f"{data_root}/sf0.01")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    rows = scores.join(labels, "doc_id").select("kept", labels.quality).collect()
    assert np.mean([r.kept == (r.quality == 1) for r in rows]) > 0.95


def test_stored_tables_leave_no_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {f for f in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in f}
    before = shuffled()
    stored(spark.range(1000).repartition(3, "id"))
    deadline = time.time() + 20
    while shuffled() - before and time.time() < deadline:
        time.sleep(0.2)
    assert not shuffled() - before


def edited_line(rng, line, edits):
    for _ in range(edits):
        at = rng.randrange(len(line))
        line = line[:at] + rng.choice(["", "X", "Y" + line[at]]) + line[at + 1:]
    return line
