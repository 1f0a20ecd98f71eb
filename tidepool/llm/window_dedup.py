"""Removing word windows that an earlier document already holds.

Neighbouring windows of a text mostly share their minimiser, the few words in a
row with the least hash.  Such a run of windows travels as one packed string to
the bucket of its minimiser.  Equal windows have equal minimisers, so each
bucket sorts its own windows and finds the first document of each, by the words
themselves.  Minimisers that only one document holds need no bucket.  Phrases
that would fill large buckets come last in the order and serve only windows that
hold no rarer phrase.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tidepool.llm.common import CHARS_AT_ONCE, stored, with_found, with_size_checked_broadcast
from tidepool.sources.tables import read_table

#: A minimiser is a third of a window long, up to this many words.
PHRASE_WORDS = 4
#: A phrase that would gather more packed strings than this is frequent.
BUCKET_ROWS = 1 << 14
#: At most this many phrases are treated as frequent, the most frequent ones.
FREQUENT_PHRASES = 1 << 17
#: Phrases that a task met less often are no candidates for it.
MET_OFTEN = 16
#: Windows of one text that are looked at together.
WORDS_AT_ONCE = 1 << 17
#: Odd multiplier of the prefix sums, and its inverse modulo 2 ** 64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: A table of more ids than this is joined by a shuffle.
BROADCAST_ROWS = 1_000_000


class PhraseHashes:
    """Hashes of ``words`` words in a row, by prefix sums over the bytes of a line."""

    def __init__(self, words: int) -> None:
        self.words = words
        self.value = np.random.default_rng(13).integers(0, 1 << 63, 256, np.uint64)
        self.up = self.down = np.ones(1, np.uint64)

    def of(self, line: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """63-bit hashes of all phrases; ``ends`` are the places of the spaces after words."""
        if len(line) >= len(self.up):
            size = 2 * len(line)
            self.up, self.down = (np.multiply.accumulate(
                np.concatenate([np.ones(1, np.uint64), np.full(size, b, np.uint64)]))
                for b in (BASE, INVERSE))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.value[line] * self.up[:len(line)])[ends]])
        starts = np.append(0, ends + 1)[:len(ends) - self.words + 1]
        found = (sums[self.words:] - sums[:-self.words]) * self.down[starts]
        found = (found ^ found >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        return (found ^ found >> np.uint64(32)) >> np.uint64(1)


class Runs(NamedTuple):
    """Runs of windows that share a minimiser, from texts looked at together."""

    line: bytes  #: The words, each with a space behind it.
    text: np.ndarray  #: The number of the text that holds the run.
    first: np.ndarray  #: The number of the run's first word in its text.
    start: np.ndarray  #: Where the run's words begin and end in the line.
    end: np.ndarray
    phrase: np.ndarray  #: The minimiser.

    def packed(self) -> Iterator[bytes]:
        """The words of each run as one string."""
        return (self.line[a:b] for a, b in zip(self.start.tolist(), self.end.tolist()))

    def among(self, phrases: np.ndarray) -> Runs:
        """The runs whose minimiser is one of the given phrases."""
        found = np.isin(self.phrase, phrases)
        return Runs(self.line, *(column[found] for column in self[1:]))


def window_runs(texts: Iterable[bytes], window: int, hashes: PhraseHashes, frequent: np.ndarray) -> Iterator[Runs]:
    """All windows of the texts, in runs of at most ``window`` windows.

    ``frequent`` is a sorted array of phrases that come last in the order.
    """
    parts, places, size = [], [], 0
    for i, text in enumerate(texts):
        words = text.split()
        for at in range(0, len(words) - window + 1, WORDS_AT_ONCE):  # Long texts come in several parts.
            parts.append(b" ".join([*words[at:at + WORDS_AT_ONCE + window - 1], b""]))
            places.append((i, at))
            size += len(parts[-1])
            if size >= CHARS_AT_ONCE:
                yield _runs_of(parts, places, window, hashes, frequent)
                parts, places, size = [], [], 0
    if parts:
        yield _runs_of(parts, places, window, hashes, frequent)


def _runs_of(parts: list[bytes], places: list[tuple[int, int]], window: int, hashes: PhraseHashes,
             frequent: np.ndarray) -> Runs:
    line = b"".join(parts)
    data = np.frombuffer(line, np.uint8)
    ends = np.flatnonzero(data == 32)
    order = hashes.of(data, ends)
    if len(frequent):
        near = np.minimum(np.searchsorted(frequent, order), len(frequent) - 1)
        order |= (frequent[near] == order).astype(np.uint64) << np.uint64(63)
    least, width = order, 1  # Least of ``width`` neighbours, from ever wider ones.
    while width <= window - hashes.words:
        step = min(width, window - hashes.words + 1 - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    borders = np.searchsorted(ends, np.cumsum([len(p) for p in parts]))  # First word of each next part.
    part = np.repeat(np.arange(len(parts)), np.diff(borders, prepend=0))
    whole = np.flatnonzero(part[:len(least)] == part[window - 1:])  # Windows within one part.
    least = least[whole]
    first = np.append(0, np.flatnonzero((least[1:] != least[:-1]) | (np.diff(whole) > 1)) + 1)
    size = np.diff(first, append=len(least))
    if size.max() > window:  # A phrase that recurs: parts of such a run may lie apart, so it is cut.
        first = np.flatnonzero((np.arange(len(least)) - np.repeat(first, size)) % window == 0)
    last = np.append(first[1:], len(least)) - 1
    phrase, first, last = least[first].view(np.int64), whole[first], whole[last]
    text, at = np.array(places).T
    return Runs(line, text[part[first]], first - np.append(0, borders)[part[first]] + at[part[first]],
                np.append(-1, ends)[first] + 1, ends[last + window - 1], phrase)


def phrase_hashes(window: int) -> PhraseHashes:
    return PhraseHashes(min(PHRASE_WORDS, max(1, window // 3)))


def frequent_phrases(texts: DataFrame, window: int) -> np.ndarray:
    """The phrases that are minimisers of more than BUCKET_ROWS runs, FREQUENT_PHRASES at most.

    Every task counts its whole part of the texts and reports the phrases that it
    met MET_OFTEN times and that make up at least one in FREQUENT_PHRASES of its
    runs.  The choice changes how even the buckets are, not what they find.
    """
    def count(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, order, met = phrase_hashes(window), np.empty(0, np.uint64), [np.empty(0, np.int64)]
        for batch in found:
            met += [runs.phrase for runs in window_runs(batch["text"].to_pylist(), window, hashes, order)]
        phrases, n = np.unique(np.concatenate(met), return_counts=True)
        often = n >= max(MET_OFTEN, n.sum() / FREQUENT_PHRASES)
        yield pa.RecordBatch.from_arrays([pa.array(phrases[often]), pa.array(n[often])], names=["phrase", "n"])

    counted = texts.mapInArrow(count, "phrase long, n long").groupBy("phrase").agg(F.sum("n").alias("n"))
    found = counted.filter(F.col("n") > BUCKET_ROWS).orderBy(F.desc("n"), "phrase").limit(FREQUENT_PHRASES)
    return np.sort(np.array([r.phrase for r in found.collect()], np.uint64))


def earlier_windows(docs: DataFrame, window: int = 13, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc, spans``: the word ranges covered by windows that a document with a smaller id holds too.

    Spans may overlap.  Texts with fewer than ``window`` words, null texts and
    rows without an id have none and hold none.  Rows that share an id are
    copies of one document, so an id must name one text.
    """
    kind, arrow_id = docs.schema[id_col].dataType.simpleString(), to_arrow_type(docs.schema[id_col].dataType)
    texts = docs.filter(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("doc"), F.col(text_col).cast("binary").alias("text"))
    frequent = frequent_phrases(texts, window)

    def minimisers(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = phrase_hashes(window)
        for batch in found:
            for runs in window_runs(batch["text"].to_pylist(), window, hashes, frequent):
                yield pa.RecordBatch.from_arrays([batch["doc"].take(pa.array(runs.text)), pa.array(runs.phrase)],
                                                 names=["doc", "phrase"])

    held = texts.mapInArrow(minimisers, f"doc {kind}, phrase long")
    shared = stored(held.groupBy("phrase").agg(F.min("doc").alias("lo"), F.max("doc").alias("hi"))
                    .filter("lo < hi").select("phrase"), "shared-minimisers")
    wanted = stored(held.join(shared, "phrase", "left_semi").groupBy("doc").agg(
        F.collect_set("phrase").alias("shared")), "documents-to-compare")
    texts = stored(texts.join(with_size_checked_broadcast(wanted.select("doc"), BROADCAST_ROWS), "doc", "left_semi")
                   .join(wanted, "doc"), "texts-to-compare")

    def shared_runs(batch: pa.RecordBatch, hashes: PhraseHashes) -> Iterator[Runs]:
        phrases = np.unique(batch["shared"].flatten().to_numpy())
        return (runs.among(phrases) for runs in window_runs(batch["text"].to_pylist(), window, hashes, frequent))

    def pack(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = phrase_hashes(window)
        for batch in found:
            docs = batch["doc"].to_pylist()
            for runs in shared_runs(batch, hashes):
                met = {}  # Copies within the group travel once.
                for i, phrase, packed in zip(runs.text.tolist(), runs.phrase.tolist(), runs.packed()):
                    seen = met.get(packed)
                    if seen is None:
                        met[packed] = [phrase, docs[i], docs[i]]
                    elif docs[i] < seen[1]:
                        seen[1] = docs[i]
                    elif docs[i] > seen[2]:
                        seen[2] = docs[i]
                phrases, lo, hi = zip(*met.values()) if met else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(phrases, pa.int64()), pa.array(met, pa.binary()), pa.array(lo, arrow_id),
                     pa.array(hi, arrow_id)], names=["phrase", "packed", "lo", "hi"])

    def sort_buckets(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in found for row in zip(*(c.to_pylist() for c in batch.columns)))
        out = []
        for phrase, bucket in groupby(rows, itemgetter(0)):
            ends = {}
            for _, packed, lo, hi in bucket:
                a, b = ends.get(packed, (lo, hi))
                ends[packed] = min(a, lo), max(b, hi)
            if len({doc for both in ends.values() for doc in both}) == 1:
                continue  # One document alone has these windows.
            cut = {}
            for packed in ends:
                words = packed.split(b" ")
                cut[packed] = [b" ".join(words[i:i + window]) for i in range(len(words) - window + 1)]
            first = {}
            for w, lo in sorted((w, ends[packed][0]) for packed, windows in cut.items() for w in windows):
                first.setdefault(w, lo)
            for packed, windows in cut.items():
                firsts = [first[w] for w in windows]
                if min(firsts) < ends[packed][1]:
                    out.append((phrase, xxhash.xxh3_64_intdigest(packed) - (1 << 63), firsts))
            if len(out) >= 10_000:
                yield batch_of(out)
                out = []
        yield batch_of(out)

    def batch_of(out: list[tuple]) -> pa.RecordBatch:
        phrases, keys, firsts = zip(*out) if out else ((), (), ())
        return pa.RecordBatch.from_arrays(
            [pa.array(phrases, pa.int64()), pa.array(keys, pa.int64()), pa.array(firsts, pa.list_(arrow_id))],
            names=["phrase", "packed", "firsts"])

    def look_up(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = phrase_hashes(window)
        for batch in found:
            for runs in shared_runs(batch, hashes):
                keys = [xxhash.xxh3_64_intdigest(packed) - (1 << 63) for packed in runs.packed()]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc"].take(pa.array(runs.text)), pa.array(runs.first, pa.int32()),
                     pa.array(runs.phrase), pa.array(keys, pa.int64())], names=["doc", "start", "phrase", "packed"])

    repeated = stored(
        texts.mapInArrow(pack, f"phrase long, packed binary, lo {kind}, hi {kind}")
        .repartition("phrase").sortWithinPartitions("phrase")
        .mapInArrow(sort_buckets, f"phrase long, packed long, firsts array<{kind}>"), "repeated-windows")
    runs = texts.mapInArrow(look_up, f"doc {kind}, start int, phrase long, packed long")
    # A run is no longer than a window, so the union of its windows has no gap.
    earlier = F.transform("firsts", lambda first: first < F.col("doc"))
    return (runs.join(repeated, ["phrase", "packed"]).withColumn("earlier", earlier)
            .filter(F.array_contains("earlier", True))
            .select("doc", F.struct(
                (F.col("start") + F.array_position("earlier", True) - 1).cast("int").alias("start"),
                (F.col("start") + F.size("earlier") - F.array_position(F.reverse("earlier"), True)
                 + window).cast("int").alias("end")).alias("span"))
            .groupBy("doc").agg(F.collect_set("span").alias("spans")))


def without_earlier_windows(docs: DataFrame, window: int = 13, id_col: str = "doc_id",
                            text_col: str = "text") -> DataFrame:
    """``id_col, n_words, n_removed, kept`` of every row: the words left, joined by one space.

    Words end at spaces and at the control characters tab to carriage return.  A
    null text has no words, and an empty table gives no rows.  Other columns of
    ``docs`` are not read.
    """
    def cut(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            n_words, n_removed, kept = [], [], []
            for text, spans in zip(batch.column(1), batch.column(2)):
                words, parts, at = (text.as_py() or b"").split(), [], 0
                for start, end in sorted((s["start"], s["end"]) for s in spans.as_py() or ()):
                    parts += words[at:start]
                    at = max(at, end)
                parts += words[at:]
                n_words.append(len(words))
                n_removed.append(len(words) - len(parts))
                kept.append(b" ".join(parts))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], names=[id_col, "n_words", "n_removed", "kept"])

    kind = docs.schema[id_col].dataType.simpleString()
    spans = stored(earlier_windows(docs, window, id_col, text_col), "earlier-windows")
    texts = docs.select(id_col, F.col(text_col).cast("binary").alias("_text"))
    return (with_found(texts, spans.withColumnRenamed("doc", "_doc"), id_col).select(id_col, "_text", "spans")
            .mapInArrow(cut, f"`{id_col}` {kind}, n_words long, n_removed long, kept string"))


def document_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in earlier documents too, and a digest of what stays."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return without_earlier_windows(docs).select("doc_id", "n_words", "n_removed",
                                                F.sha2("kept", 256).alias("kept_sha256"))
