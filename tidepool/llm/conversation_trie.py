"""The prefix tree of conversations, and what sharing their common turns saves.

A node stands for the turns that some conversations begin with.  Its name is
the exclusive or of hashes of those turns, each taken with its place, so names
are running values and need no string of turns.  The tree is flattened to an
Euler tour: one arc enters every node, one leaves it, and each arc knows the
next.  Ranking that list gives every arc the sum of what still follows it, and
a subtree's totals are the difference between its enter and its exit arc.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.common import remove_stored, stored
from tidepool.plans.prefix import ChunkedScan
from tidepool.session import run_folder

#: Turns of one conversation that one task adds up.
TURNS_AT_ONCE = 1 << 12
#: Arcs that a task links up before segments are ranked between tasks.
ARCS_AT_ONCE = 1 << 17
#: Children of one node that one task puts in order.
CHILDREN_AT_ONCE = 1 << 20
#: A node's final conversations are listed by ranges of this many ids.
IDS_AT_ONCE = 1 << 16


def with_positions(rows: DataFrame, key: str, order: list[str], values: list[Column | str]) -> DataFrame:
    """``key, position, *values``: the place of each row among those of its key, from 1.

    Nulls come first.  The rows are sorted by key and order together, so a large
    key is spread over many tasks.
    """
    by = [key, *order]
    rows = stored(rows.repartitionByRange(*by).sortWithinPartitions(*by).select(
        key, *values, F.monotonically_increasing_id().alias("_at")), "sorted-rows")
    part = F.shiftright("_at", 33).alias("_part")
    starts = rows.groupBy(key, part).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    place = (F.col("_at") - F.col("_first") + F.col("_before") + 1).alias("position")
    return rows.withColumn("_part", part).join(starts, [key, "_part"]).select(
        key, place, *[c for c in rows.columns if c not in (key, "_at")])


def _prefixes(turns: DataFrame) -> DataFrame:
    """``conv, depth, k1, k2, up1, up2, chars``: every conversation's prefixes, named, with their parents."""
    block = F.shiftright("depth", TURNS_AT_ONCE.bit_length() - 1).alias("block")
    marks = turns.select("conv", "depth", block, "chars", *[
        F.xxhash64("depth", f"c{i}").alias(f"m{i}") for i in (1, 2)])
    running = Window.partitionBy("conv", "block").orderBy("depth")
    earlier = Window.partitionBy("conv").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = marks.groupBy("conv", "block").agg(F.bit_xor("m1").alias("b1"), F.bit_xor("m2").alias("b2"))
    blocks = blocks.select("conv", "block", *[
        F.coalesce(F.bit_xor(f"b{i}").over(earlier), F.lit(0)).alias(f"b{i}") for i in (1, 2)])
    return marks.select("*", *[F.bit_xor(f"m{i}").over(running).alias(f"r{i}") for i in (1, 2)]).join(
        blocks, ["conv", "block"]).select(
        "conv", "depth", "chars",
        *[F.col(f"r{i}").bitwiseXOR(F.col(f"b{i}")).alias(f"k{i}") for i in (1, 2)],
        *[F.col(f"r{i}").bitwiseXOR(F.col(f"b{i}")).bitwiseXOR(F.col(f"m{i}")).alias(f"up{i}") for i in (1, 2)])


def _final_digests(ends: DataFrame) -> DataFrame:
    """``k1, k2, depth, ends_sha256`` from the name of every conversation's last node.

    Ids are joined range by range, and the ranges are digested in order, so a node
    where very many conversations end never fills a task's memory.
    """
    lists = ends.groupBy("k1", "k2", "depth", F.floor(F.col("conv") / IDS_AT_ONCE).alias("ids")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv")), lambda c: c.cast("string")), ",").alias("list"))

    def digest(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in found for row in zip(*(batch[c].to_pylist() for c in ("k1", "k2", "depth", "list"))))
        out = []
        for node, parts in groupby(rows, lambda row: row[:3]):
            sha = hashlib.sha256()
            for i, part in enumerate(parts):
                sha.update((b"," if i else b"") + part[3].encode())
            out.append((*node, sha.hexdigest()))
            if len(out) == 10_000:
                yield batch_of(out)
                out = []
        if out:
            yield batch_of(out)

    def batch_of(out: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=["k1", "k2", "depth", "ends_sha256"])

    return lists.repartition("k1", "k2", "depth").sortWithinPartitions("k1", "k2", "depth", "ids").mapInArrow(
        digest, "k1 long, k2 long, depth long, ends_sha256 string")


def list_sums(arcs: DataFrame) -> DataFrame:
    """``conv, step, leaves, saved``: for every arc of a list, the sums over it and all that follow.

    Arcs are named by ``conv, step`` and name their successor in ``next_conv,
    next_step``, null at the end.  Tasks first link up the arcs that they hold,
    sorted by name, into segments.  The segments then double the stretch they look
    over until each sees the end.
    """
    def link(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in found:
            held.append(batch)
            size += len(batch)
            if size >= ARCS_AT_ONCE:
                yield linked(pa.Table.from_batches(held))
                held, size = [], 0
        if size:
            yield linked(pa.Table.from_batches(held))

    def linked(arcs: pa.Table) -> pa.RecordBatch:
        column = lambda c: arcs[c].fill_null(-1).to_numpy()
        n, convs = len(arcs), np.unique(column("conv"))
        steps = np.int64(max(column("step").max(), column("next_step").max()) + 1)
        names = np.searchsorted(convs, column("conv")) * steps + column("step")
        order = np.argsort(names)
        at = np.minimum(np.searchsorted(convs, column("next_conv")), len(convs) - 1)
        wanted = at * steps + column("next_step")
        to = order[np.minimum(np.searchsorted(names, wanted, sorter=order), n - 1)]
        here = (names[to] == wanted) & (convs[at] == column("next_conv")) & (column("next_step") >= 0)
        head = np.ones(n, bool)
        head[to[here]] = False
        last = np.where(here, to, np.arange(n))
        own = [column("leaves"), column("saved")]
        sums = [np.where(here, s, 0) for s in own]
        while (last[last] != last).any():
            sums = [s + s[last] for s in sums]
            last = last[last]
        leaves, saved = (s + o[last] for s, o in zip(sums, own))
        return pa.RecordBatch.from_arrays(
            [*(arcs[c].combine_chunks() for c in ("conv", "step")),
             *(arcs[c].combine_chunks().take(pa.array(last)) for c in ("next_conv", "next_step")),
             pa.array(leaves), pa.array(saved), pa.array(head)],
            names=["conv", "step", "next_conv", "next_step", "leaves", "saved", "head"])

    spark = arcs.sparkSession
    found = stored(arcs.repartitionByRange("conv", "step").mapInArrow(
        link, "conv long, step long, next_conv long, next_step long, leaves long, saved long, head boolean"), "arcs")

    def joined(rows: DataFrame, following: DataFrame) -> DataFrame:
        """Every row's sums and successor after the stretch of its successor is added."""
        after = following.select(*[F.col(c).alias(f"a_{c}") for c in SEGMENT])
        return rows.join(after, (F.col("next_conv") == F.col("a_conv")) & (F.col("next_step") == F.col("a_step")),
                         "left").select("conv", "step", F.col("a_next_conv").alias("next_conv"),
                                        F.col("a_next_step").alias("next_step"),
                                        *[(F.col(c) + F.coalesce(f"a_{c}", F.lit(0))).alias(c)
                                          for c in ("leaves", "saved")])

    path = run_folder(spark, "segments")
    segments = stored(found.filter("head").select(*SEGMENT), path=path)
    while segments.filter("next_conv is not null").limit(1).count():
        before, path = path, run_folder(spark, "segments")
        segments = stored(joined(segments, segments), path=path)
        remove_stored(spark, before)
    return joined(found, segments).select("conv", "step", "leaves", "saved")


SEGMENT = ("conv", "step", "next_conv", "next_step", "leaves", "saved")


def conversation_trie(turns: DataFrame, ids: DataFrame | None = None, id_col: str = "conv_id",
                      turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per node of the prefix tree: the turns that some conversations begin with.

    A node is named by the least id of its conversations and its depth; the root
    has depth 0.  Columns: ``conv_id, depth, parent_conv_id, n_convs, n_children,
    n_leaves, saved_tokens, ends_sha256``.  ``n_leaves`` counts the childless nodes
    of the subtree.  ``saved_tokens`` adds up, over the subtree, the characters of
    each node's last text that all its conversations but one need not repeat.
    ``ends_sha256`` digests the ids of the conversations that end at the node.

    Turns are ordered by number, then role and text; null numbers come first, and
    null roles and texts count as empty.  Repeated rows are turns of their own.
    Rows without an id are left out.  ``ids`` may name further conversations, which
    have no turns.  Ids must be whole numbers.  Without conversations there is no
    node, not even a root.
    """
    filled = turns.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(a) for c, a in ((role_col, "role"), (text_col, "text"))])
    content = [F.xxhash64(F.lit(i), "role", "text").alias(f"c{i}") for i in (1, 2)]
    placed = with_positions(filled, "conv", ["turn", "role", "text"],
                            [*content, F.length("text").cast("long").alias("chars")])
    prefixes = stored(_prefixes(placed.withColumnRenamed("position", "depth")), "prefixes")
    last = prefixes.groupBy("conv").agg(F.max(F.struct("depth", "k1", "k2")).alias("end"))
    everyone = last.select("conv", "end.*")
    if ids is not None:
        others = ids.select(F.col(id_col).cast("long").alias("conv")).filter("conv is not null").distinct()
        zero = F.lit(0).cast("long")
        everyone = everyone.unionByName(others.join(last, "conv", "left_anti").select(
            "conv", zero.alias("depth"), zero.alias("k1"), zero.alias("k2")))
    everyone = stored(everyone, "conversation-ends")
    root = everyone.agg(F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n_convs")).filter("conv is not null")
    least = root.first()
    least = least.conv if least else None

    nodes = stored(prefixes.groupBy("k1", "k2", "depth").agg(
        F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n_convs"), F.min("chars").alias("chars"),
        F.min("up1").alias("up1"), F.min("up2").alias("up2")), "nodes")
    parents = nodes.select(F.col("k1").alias("up1"), F.col("k2").alias("up2"), (F.col("depth") + 1).alias("depth"),
                           F.col("conv").alias("parent"))
    nodes = stored(nodes.filter("depth > 1").join(parents, ["up1", "up2", "depth"]).drop("up1", "up2").unionByName(
        nodes.filter("depth = 1").drop("up1", "up2").withColumn("parent", F.lit(least).cast("long"))).unionByName(
        root.selectExpr("conv", "n_convs", "0L as chars", "0L as depth", "0L as k1", "0L as k2",
                        "cast(null as long) as parent")), "linked-nodes")

    below = nodes.filter("depth > 0")
    children = below.groupBy(F.col("parent").alias("conv"), (F.col("depth") - 1).alias("depth")).agg(
        F.count(F.lit(1)).alias("n_children"), F.min("conv").alias("child"))
    # A node may have any number of children, so each finds its next sibling by ranges of ids.
    scan = ChunkedScan(below.select("parent", "depth", "conv"), ["parent", "depth"], "conv", CHILDREN_AT_ONCE)
    inside = scan.rows.withColumn("sibling", F.lead("conv").over(scan.ordered()))
    siblings = scan.carry(inside, [F.min("conv").alias("first")],
                          lambda by_key, earlier: [F.lead("first").over(by_key).alias("later")]).select(
        "conv", "depth", F.coalesce("sibling", "later").alias("sibling"))
    nodes = stored(nodes.join(children, ["conv", "depth"], "left").join(siblings, ["conv", "depth"], "left")
                   .fillna(0, ["n_children"]), "tour-nodes")
    step = F.col("depth") * 2  # Entering a node has an even step, leaving it an odd one.
    enter = nodes.select(
        "conv", step.alias("step"), F.coalesce("child", "conv").alias("next_conv"),
        F.when(F.col("child").isNull(), step + 1).otherwise(step + 2).alias("next_step"),
        (F.col("n_children") == 0).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    leave = nodes.select(
        "conv", (step + 1).alias("step"), F.coalesce("sibling", "parent").alias("next_conv"),
        F.when(F.col("sibling").isNotNull(), step).when(F.col("parent").isNotNull(), step - 1).alias("next_step"),
        F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved"))
    sign = F.when(F.col("step") % 2 == 0, 1).otherwise(-1)
    totals = list_sums(enter.unionByName(leave)).groupBy("conv", F.floor(F.col("step") / 2).alias("depth")).agg(
        F.sum(sign * F.col("leaves")).alias("n_leaves"), F.sum(sign * F.col("saved")).alias("saved_tokens"))
    return (nodes.join(_final_digests(everyone), ["k1", "k2", "depth"], "left").join(totals, ["conv", "depth"])
            .select(F.col("conv").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs",
                    "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
