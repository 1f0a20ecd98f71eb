"""Removing long byte strings that occur more than once in a corpus.

Sorting a suffix for every byte would exchange hundreds of times the corpus, so
only suffixes at anchors are compared.  The anchor of a window is the position
in it whose following ``half`` bytes have the least hash; equal windows have
their anchor at the same place.  Anchors with equal surroundings settle all
their windows at once.  Only where the surroundings differ, at the ends of a
repeated passage, are windows compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.common import stored, with_found, with_size_checked_broadcast
from tidepool.sources.tables import read_table

#: Odd multiplier of the rolling hash, and its inverse modulo 2 ** 64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Windows whose anchors are found at once; their positions fit POSITION_BITS.
WINDOWS_AT_ONCE, POSITION_BITS = 1 << 20, 21
#: A table of more ids or hashes than this is joined by a shuffle.
BROADCAST_ROWS = 1_000_000
SPANS = "array<struct<start:int,end:int>>"


class Roller:
    """Hashes of all substrings of one length, by prefix sums."""

    def __init__(self) -> None:
        self.value = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)
        self.up = self.down = np.ones(1, np.uint64)

    def hashes(self, data: np.ndarray, length: int) -> np.ndarray:
        n = len(data) + 1
        if n > len(self.up):
            size = max(n, 2 * len(self.up))
            self.up, self.down = (np.multiply.accumulate(
                np.concatenate([np.ones(1, np.uint64), np.full(size, b, np.uint64)]))
                for b in (BASE, INVERSE))
        sums = np.zeros(n, np.uint64)
        np.cumsum(self.value[data] * self.up[:n - 1], out=sums[1:])
        found = (sums[length:] - sums[:n - length]) * self.down[:n - length]
        return (found ^ (found >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours, from running minima of blocks of that width."""
    n = len(values)
    blocks = np.full(-(-n // width) * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])


def anchors(text: bytes, window: int, roller: Roller) -> Iterator[tuple[int, int, int, int, int]]:
    """``hash, surroundings, anchor, first, last``: the windows from first to last share an anchor."""
    half = window // 2
    reach = window - half
    mask = np.uint64((1 << POSITION_BITS) - 1)
    held = None
    for at in range(0, len(text) - window + 1, WINDOWS_AT_ONCE):
        part = np.frombuffer(text, np.uint8, min(WINDOWS_AT_ONCE + window - 1, len(text) - at), at)
        hashes = roller.hashes(part, half)
        ranked = hashes & ~mask | np.arange(len(hashes), dtype=np.uint64)
        place = (sliding_least(ranked, reach + 1) & mask).astype(np.int64)
        ends = np.append(np.flatnonzero(np.diff(place)), len(place) - 1)
        for first, last in zip([0, *(ends[:-1] + 1).tolist()], ends.tolist()):
            p = int(place[last])
            # Where the text begins or ends within reach, that is part of the surroundings.
            left, right = max(0, at + p - reach), at + p + window
            first += at
            if held and held[2] == at + p:  # The anchor also serves the last windows of the part before.
                first = held[3]
            elif held:
                yield held
            held = (int(hashes[p]), xxhash.xxh3_64_intdigest(text[left:right], at + p - left),
                    at + p, first, at + last)
    if held:
        yield held


def _signed(values: list[int]) -> pa.Array:
    return pa.array(np.array(values, np.uint64).view(np.int64))


def repeated_spans(docs: DataFrame, window: int = 400, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``doc, spans``: the byte ranges covered by strings of ``window`` bytes that recur.

    A string recurs if it starts anywhere else, in the same text too.  Spans may
    overlap.  Texts shorter than the window, null texts and rows without an id
    have none.  An id must name one text; repeated rows count as copies.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.filter(F.col(id_col).isNotNull() & (F.octet_length(text_col) >= window)).select(
        F.col(id_col).alias("doc"), F.col(text_col).cast("binary").alias("text"))

    def found_anchors(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roller = Roller()
        for batch in found:
            for i, text in enumerate(batch["text"]):
                h, c, p, a, b = zip(*anchors(text.as_py(), window, roller))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc"].take(pa.array(np.full(len(h), i))), _signed(h), _signed(c),
                     *(pa.array(x, pa.int32()) for x in (p, a, b))],
                    names=["doc", "h", "c", "anchor", "first", "last"])

    rows = stored(texts.mapInArrow(
        found_anchors, f"doc {kind}, h long, c long, anchor int, first int, last int"), "anchors")
    again = stored(rows.groupBy("h").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("h"),
                   "anchor-hashes")
    rows = stored(rows.join(with_size_checked_broadcast(again, BROADCAST_ROWS), "h", "left_semi"),
                  "repeated-anchors")
    # One class for each kind of surroundings.
    classes = rows.groupBy("h", "c").agg(F.count(F.lit(1)).alias("n"),
                                         F.min(F.xxhash64("doc", "anchor")).alias("one"))
    kinds = classes.groupBy("h").agg(F.count(F.lit(1)).alias("kinds"))
    classes = stored(classes.join(kinds, "h"), "anchor-classes")
    met = stored(rows.join(classes, ["h", "c"]), "met-anchors")
    whole = met.filter("n > 1").select("doc", F.col("first").alias("start"),
                                       (F.col("last") + window).alias("end"))
    # Text ends of repeats: their windows, and those of one anchor of every other class.
    asked = met.filter((F.col("kinds") > 1) & ((F.col("n") == 1)
                                               | (F.xxhash64("doc", "anchor") == F.col("one"))))
    lists = stored(asked.groupBy("doc").agg(F.collect_set(F.struct(
        "anchor", "first", "last", (F.col("n") == 1).alias("open"))).alias("asked")), "open-anchors")

    def found_windows(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roller = Roller()
        for batch in found:
            for i, (text, asked) in enumerate(zip(batch["text"], batch["asked"])):
                text, asked = np.frombuffer(text.as_py(), np.uint8), asked.as_py()
                hashes = [roller.hashes(text[a["first"]:a["last"] + window], window) for a in asked]
                sizes = [len(h) for h in hashes]
                spread = lambda key: np.repeat([a[key] for a in asked], sizes)
                starts = np.concatenate([np.arange(a["first"], a["last"] + 1) for a in asked])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc"].take(pa.array(np.full(len(starts), i))),
                     pa.array(np.concatenate(hashes).view(np.int64)), pa.array(spread("anchor"), pa.int32()),
                     pa.array(starts, pa.int32()), pa.array(spread("open"))],
                    names=["doc", "h", "anchor", "start", "open"])

    open_texts = texts.join(with_size_checked_broadcast(lists.select("doc"), BROADCAST_ROWS), "doc",
                            "left_semi").join(lists, "doc").select("doc", "text", "asked")
    windows = stored(open_texts.mapInArrow(
        found_windows, f"doc {kind}, h long, anchor int, start int, open boolean"), "open-windows")
    shared = windows.groupBy("h").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("h")
    # The windows of an anchor all contain it, so their union has no gap.
    parts = (windows.filter("open").join(shared, "h", "left_semi").groupBy("doc", "anchor")
             .agg(F.min("start").alias("start"), (F.max("start") + window).alias("end")))
    return (whole.unionByName(parts.select("doc", "start", "end")).groupBy("doc")
            .agg(F.collect_set(F.struct("start", "end")).alias("spans")))


def without_repeats(docs: DataFrame, window: int = 400, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``id_col, n_bytes, kept, removed`` of every row: the bytes left and the ranges removed.

    ``removed`` lists maximal ranges in order.  Null texts count as empty.
    """
    def cut(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            kept, removed = [], []
            for text, spans in zip(batch.column(1), batch.column(2)):
                text, runs, parts, at = text.as_py() or b"", [], [], 0
                for start, end in sorted((s["start"], s["end"]) for s in spans.as_py() or ()):
                    if runs and start <= runs[-1]["end"]:
                        runs[-1]["end"] = max(end, runs[-1]["end"])
                    else:
                        runs.append({"start": start, "end": end})
                for run in runs:
                    parts.append(text[at:run["start"]])
                    at = run["end"]
                kept.append(b"".join([*parts, text[at:]]))
                removed.append(runs)
            span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t.as_py() or b"") for t in batch.column(1)], pa.int64()),
                 pa.array(kept, pa.binary()), pa.array(removed, pa.list_(span))],
                names=[id_col, "n_bytes", "kept", "removed"])

    kind = docs.schema[id_col].dataType.simpleString()
    spans = stored(repeated_spans(docs, window, id_col, text_col), "repeated-spans")
    texts = docs.select(id_col, F.col(text_col).cast("binary").alias("_text"))
    return (with_found(texts, spans.withColumnRenamed("doc", "_doc"), id_col).select(id_col, "_text", "spans")
            .mapInArrow(cut, f"`{id_col}` {kind}, n_bytes long, kept binary, removed {SPANS}"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages of every document of the corpus, and a digest of what stays."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return without_repeats(docs).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
