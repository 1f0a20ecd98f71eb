"""Near-duplicate documents by SimHash fingerprints and sharded BK-trees.

Fingerprints that differ in at most ``r`` of their 64 bits still agree in full
once the ``r`` right blocks of bits are masked out.  Every choice of masked
blocks therefore deals the distinct fingerprints into shards, and two close
fingerprints share a shard for at least one choice.  A shard can differ only in
its masked bits, which bounds its size whatever the corpus holds.  Each shard
builds a BK-tree and looks its members up in it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.common import stored
from tidepool.llm.components import connected_components
from tidepool.sources.tables import read_table

SEED = 42
#: Blocks that stay unmasked for every choice; more blocks make smaller shards.
FIXED_BLOCKS = 6
#: Shingle hashes whose bits are counted at once.
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a UTF-8 text: bit i is set if it is set in over half the shingle hashes.

    Words are split at ASCII white space after A-Z are lower-cased.  A text of
    fewer words than a shingle is one shingle; a text without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b - 1], SEED)
                       for a, b in zip(starts, ends[min(shingle, len(words)) - 1:])], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), HASHES_AT_ONCE):
        bits = np.unpackbits(hashes[i:i + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``id_col, fingerprint`` (as a signed long) of every row; null texts count as empty."""
    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            prints = np.array([fingerprint(t.as_py() or b"", shingle) for t in batch.column(1)],
                              "<u8").view("<i8")
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints)],
                                             names=[id_col, "fingerprint"])

    rows = docs.select(id_col, F.col(text_col).cast("binary"))
    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(batches, f"`{id_col}` {kind}, fingerprint long")


class BKTree:
    """Integers under Hamming distance; children are keyed by their distance to the parent."""

    def __init__(self) -> None:
        self.root: int | None = None
        self.children: dict[int, dict[int, int]] = {}

    def add(self, value: int) -> None:
        self.children[value] = {}
        if self.root is None:
            self.root = value
            return
        node = self.root
        while (child := self.children[node].setdefault((node ^ value).bit_count(), value)) != value:
            node = child

    def within(self, value: int, radius: int) -> Iterable[int]:
        """Members at most ``radius`` bits away; only edges that can lead to one are followed."""
        stack = [] if self.root is None else [self.root]
        while stack:
            node = stack.pop()
            distance = (node ^ value).bit_count()
            if distance <= radius:
                yield node
            edges = self.children[node]
            stack += [edges[d] for d in range(distance - radius, distance + radius + 1)
                      if d in edges]


def shard_links(members: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that join the members of a shard just as all its pairs within the radius do."""
    tree, leader = BKTree(), {m: m for m in members}

    def lead(x: int) -> int:
        while leader[x] != x:
            leader[x] = x = leader[leader[x]]
        return x

    for m in members:
        for near in tree.within(m, radius):
            if (x := lead(near)) != (y := lead(m)):
                leader[y] = x
                yield near, m
        tree.add(m)


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints at most ``max_bits`` bits apart."""
    blocks = max_bits + FIXED_BLOCKS
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = []
    for choice in combinations(range(blocks), max_bits):
        kept = (1 << 64) - 1
        for i in choice:
            kept ^= (1 << edges[i + 1]) - (1 << edges[i])
        masks.append(kept - (1 << 64) if kept >> 63 else kept)
    choices = F.array(*(F.struct(F.lit(i).alias("choice"), F.lit(m).cast("long").alias("mask"))
                        for i, m in enumerate(masks)))
    value = F.col("fingerprint")
    shards = (prints.select("fingerprint").distinct()
              .select("fingerprint", F.explode(choices).alias("c"))
              .groupBy("c.choice", value.bitwiseAND(F.col("c.mask")).alias("fixed"))
              .agg(F.collect_list("fingerprint").alias("members"))
              .filter(F.size("members") > 1).select("members"))

    def linked(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            links = [(a, b) for row in batch.column(0) for a, b in shard_links(
                np.asarray(row.values, "<i8").view("<u8").tolist(), max_bits)]
            pairs = np.array(links, "<u8").reshape(-1, 2).view("<i8")
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])],
                                             names=["a", "b"])

    return shards.mapInArrow(linked, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, fingerprint, component_id`` of every row.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    a component is named by its smallest id.  Empty and null texts share the
    fingerprint 0.  An empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    roots = connected_components(fingerprint_links(prints, max_bits)).toDF("fingerprint", "root")
    first = (prints.groupBy("fingerprint").agg(F.min(id_col).alias("first"))
             .join(roots, "fingerprint", "left")
             .withColumn("root", F.coalesce("root", "fingerprint")))
    first = stored(first, "fingerprint-roots")
    names = first.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(first.join(names, "root").select("fingerprint", "component_id"),
                       "fingerprint").select(id_col, "fingerprint", "component_id")


def one_per_group(docs: DataFrame, shingle: int = 3, max_bits: int = 2,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without their near-duplicates: of each component the smallest id stays.

    Rows that share an id are one document and stay or go together.
    """
    groups = near_duplicates(docs, shingle, max_bits, id_col, text_col)
    gone = groups.filter(F.col(id_col) != F.col("component_id")).select(id_col)
    return docs.join(stored(gone, "near-duplicates"), id_col, "left_anti").select(docs.columns)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and component of every document of the corpus."""
    return near_duplicates(read_table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")
