"""Window dedup, vector codes and the conversation tree against brute-force versions.

All texts, vectors and chat turns are made up for the tests.
"""

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from tidepool.llm import conversation_trie as trie
from tidepool.llm import vector_codes as codes
from tidepool.llm import window_dedup as windows


def corpus(seed):
    rng = random.Random(seed)
    words = ["sea", "é", "The", "tide,", "a", "10"] + [f"w{i}" for i in range(60)]
    texts = [" ".join(rng.choices(words, k=rng.choice([3, 12, 13, 80]))) for _ in range(40)]
    common = " ".join(rng.choices(words, k=30))
    texts += [f"{rng.choice(words)}\t{common}\n{rng.choice(words)} end" for _ in range(15)]
    texts += [texts[3], texts[50], "a " * 300, "a\n" * 70 + "b " * 20, "a b " * 200, " ".join(texts), None, "", " \n"]
    return texts


def kept_words(texts, window):
    """What stays of every text, its position being its id."""
    words = [(t or "").replace("\n", " ").replace("\t", " ").split(" ") for t in texts]
    words = [[w for w in ws if w] for ws in words]
    first, kept = {}, []
    for i, ws in enumerate(words):
        gone = set()
        for at in range(len(ws) - window + 1):
            if first.setdefault(tuple(ws[at:at + window]), i) < i:
                gone.update(range(at, at + window))
        kept.append((len(ws), len(gone), " ".join(w for k, w in enumerate(ws) if k not in gone)))
    return kept


@pytest.mark.parametrize("window, at_once, bucket", [(13, 1 << 17, 1 << 14), (13, 50, 3), (4, 20, 1 << 14), (2, 7, 2)])
def test_earlier_windows(spark, monkeypatch, window, at_once, bucket):
    monkeypatch.setattr(windows, "WORDS_AT_ONCE", at_once)
    monkeypatch.setattr(windows, "BUCKET_ROWS", bucket)
    monkeypatch.setattr(windows, "MET_OFTEN", 1)
    texts = corpus(1)
    docs = spark.createDataFrame([(i, t, "x", -1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, spans string, pair int").repartition(4)
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept)
             for r in windows.without_earlier_windows(docs, window).collect()}
    assert found == dict(enumerate(kept_words(texts, window)))


def test_window_dedup_of_odd_tables(spark):
    text = " ".join(map(str, range(20)))
    docs = spark.createDataFrame([("b", text), ("a", text), ("a", text), (None, text)], "name string, body string")
    found = windows.without_earlier_windows(docs, id_col="name", text_col="body").collect()
    assert sorted((r.name or "", r.n_removed) for r in found) == [("", 0), ("a", 0), ("a", 0), ("b", 20)]
    assert windows.without_earlier_windows(docs.limit(0), id_col="name", text_col="body").collect() == []


def plain_codes(vectors, parts, entries, rounds):
    x = np.floor(np.array(vectors, float) * 4096).astype(np.int64).reshape(len(vectors), parts, -1)
    book = x[:entries].transpose(1, 0, 2).copy()
    nearest = lambda: np.stack([np.square(x[:, p, None] - book[p]).sum(2).argmin(1) for p in range(parts)], 1)
    for _ in range(rounds):
        found = nearest()
        for p in range(parts):
            for e in set(found[:, p]):
                mine = x[found[:, p] == e, p]
                book[p, e] = mine.sum(0) // len(mine)
    found = nearest()
    error = sum(np.square(x[:, p] - book[p][found[:, p]]).sum(1) for p in range(parts))
    return found, error, book


@pytest.mark.parametrize("n, parts, entries, misses", [(600, 4, 16, 0.01), (600, 2, 32, 1.0), (9, 2, 16, 0.01)])
def test_vector_codes(spark, monkeypatch, n, parts, entries, misses):
    monkeypatch.setattr(codes, "MISSES", misses)
    rng = np.random.default_rng(n)
    vectors = np.round(rng.normal(size=(n, 8)) + rng.integers(0, 4, (n, 1)), 1)  # Coarse, so that distances tie.
    vectors[n // 2:n // 2 + 4] = vectors[0]
    odd = [None, [None] * 8, [math.nan] + [0.0] * 7, [math.inf] + [0.0] * 7]
    rows = [(i, v.tolist(), i % 3 or None, "x") for i, v in enumerate(vectors)] + [(-1, v, 1, "x") for v in odd]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, totals string").repartition(3)
    coded, books = codes.learn_codes(table, parts, entries)
    found, error, book = plain_codes(vectors, parts, entries, 6)
    assert (books.entries == book).all()
    assert {r.vec: (list(r.code), r.error) for r in coded.collect()} == {
        i: (found[i].tolist(), error[i]) for i in range(n)}


def test_vector_codes_of_odd_tables(spark):
    table = spark.createDataFrame([(1, [0.5, 1.0], 1)], "vec_id long, embedding array<float>, label int")
    coded, books = codes.learn_codes(table.limit(0), 2)
    assert coded.collect() == [] and books is None
    mixed = table.unionByName(spark.createDataFrame([(2, [0.5], 1)], table.schema))
    with pytest.raises(Exception, match="all vectors must have one length"):
        codes.learn_codes(mixed, 2)


def plain_trie(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            members[conversations[c][:d]].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (
            (len(members[node]) - 1) * len(node[-1][1]) if node else 0)
    digest = lambda node: hashlib.sha256(",".join(
        str(c) for c in members[node] if conversations[c] == node).encode()).hexdigest()
    return sorted((m[0], len(n), members[n[:-1]][0] if n else -1, len(m), len(children[n]), leaves[n], saved[n],
                   digest(n)) for n, m in members.items())


@pytest.mark.parametrize("at_once", [1 << 12, 4])
def test_conversation_trie(spark, monkeypatch, at_once):
    for name in ("TURNS_AT_ONCE", "ARCS_AT_ONCE", "CHILDREN_AT_ONCE", "IDS_AT_ONCE"):
        monkeypatch.setattr(trie, name, at_once)
    rng = random.Random(3)
    turns = [("user", "hi"), ("user", "é?"), ("assistant", "yes"), ("", ""), ("user", "hi ")]
    chats = {c: tuple(rng.choices(turns, k=rng.choice([0, 1, 2, 5, 9]))) for c in range(-5, 60)}
    chats[70] = tuple(rng.choices(turns, k=200))
    chats |= {c: chats[70] for c in range(71, 90)}  # Many copies of one long conversation.
    rows = [(c, None if not i else i, role or None, text or None, 0)
            for c, chat in chats.items() for i, (role, text) in enumerate(chat)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int").repartition(3)
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    found = trie.conversation_trie(table, ids).fillna(-1, ["parent_conv_id"]).collect()
    assert sorted(map(tuple, found)) == plain_trie(chats)


def test_trie_of_no_conversations(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert trie.conversation_trie(table).collect() == []
