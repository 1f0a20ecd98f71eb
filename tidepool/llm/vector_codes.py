"""Compressing vectors to short codes: one codebook for each part of the vector.

Codebooks are learned by rounds of nearest-entry assignment and averaging, in
whole numbers, so every run gives the same codes.  Between the rounds each part
keeps bounds on its distances: an upper bound for its own entry, lower bounds
for the next closest entries, in order, and one outer bound for all others.
Entries move less from round to round, so for most parts the bounds prove that
nothing changed.  The rest are decided by exact whole-number distances.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.common import remove_stored, stored
from tidepool.session import run_folder
from tidepool.sources.tables import read_table

#: Components are multiplied by this and rounded down.
SCALE = 4096
#: Larger whole components could overflow the sums of squares.
LARGEST = 1 << 26
#: Bounds are kept as 32-bit floats; each step moves them outward by this share.
SLACK = 2.0 ** -20
#: Lists of closest entries are shortened while a smaller share of parts has to look beyond them.
MISSES = 0.01
STATE = "near binary, low binary"


class Codebooks(NamedTuple):
    """Entries of every part (``parts, entries, components``) and how far each moved last."""

    entries: np.ndarray
    moved: np.ndarray

    def sha256(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _binary(rows: np.ndarray) -> pa.Array:
    """One binary value per row of an array."""
    width = rows.itemsize * rows[0].size if len(rows) else 0
    offsets = np.arange(len(rows) + 1, dtype=np.int64) * width
    return pa.Array.from_buffers(pa.large_binary(), len(rows), [
        None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))]).cast(pa.binary())


def _array(column: pa.Array, kind: str, *shape: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), *shape)


def exact_distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of vectors to each of their entries, in whole numbers."""
    return np.square(x[:, None, :] - entries).sum(axis=2)


def assign_part(x: np.ndarray, near: np.ndarray | None, low: np.ndarray | None, entries: np.ndarray,
                moved: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray, int]:
    """``near, low, misses`` of one part of many vectors after its entries have moved.

    ``near`` lists the ``keep`` closest entries of each vector, its own first.
    ``low`` holds an upper bound of the distance to its own entry, lower bounds
    for the other listed ones, and a lower bound for all that are not listed.
    ``misses`` counts the vectors that had to look beyond their list.  Lists may
    be shortened, not lengthened.
    """
    n = len(x)
    new_near, new_low = np.empty((n, keep), np.uint8), np.empty((n, keep + 1), np.float32)

    def listed(rows: np.ndarray, order: np.ndarray, squares: np.ndarray, outer: np.ndarray) -> None:
        """Fresh bounds from exact distances to entries in ascending order."""
        new_near[rows] = order[:, :keep]
        new_low[rows, :keep] = np.sqrt(squares[:, :keep]) * (1 - SLACK)
        new_low[rows, 0] = np.sqrt(squares[:, 0]) * (1 + SLACK)
        beyond = np.sqrt(squares[:, keep]) * (1 - SLACK) if squares.shape[1] > keep else np.inf
        new_low[rows, keep] = np.minimum(beyond, outer)

    everyone = np.arange(n)
    if near is None:
        unsure = everyone
    else:
        had = near.shape[1]
        shift = np.concatenate([-moved[near], np.full((n, 1), -moved.max())], axis=1)
        shift[:, 0] *= -1
        low = low + shift
        low -= np.abs(low) * SLACK
        low[:, 0] += 3 * np.abs(low[:, 0]) * SLACK
        unsure = np.flatnonzero(low[:, 0] >= low[:, 1:].min(axis=1))
        # The own entry's exact distance settles some; the rest compare their listed entries.
        own = np.square(x[unsure] - entries[near[unsure, 0]]).sum(axis=1)
        low[unsure, 0] = np.sqrt(own) * (1 + SLACK)
        unsure = unsure[low[unsure, 0] >= low[unsure, 1:].min(axis=1)]
        sure = np.setdiff1d(everyone, unsure, assume_unique=True)
        new_near[sure], new_low[sure, :keep] = near[sure, :keep], low[sure, :keep]
        new_low[sure, keep] = low[sure, keep:].min(axis=1)
        if len(unsure):
            squares = exact_distances(x[unsure], entries[near[unsure]])
            order = np.lexsort((near[unsure], squares))
            squares, names = (np.take_along_axis(a, order, 1) for a in (squares, near[unsure]))
            inside = np.sqrt(squares[:, 0]) * (1 + SLACK) < low[unsure, had]
            listed(unsure[inside], names[inside], squares[inside], low[unsure[inside], had])
            unsure = unsure[~inside]
    if len(unsure):
        squares = exact_distances(x[unsure], entries[None])
        order = np.argsort(squares, axis=1, kind="stable")
        listed(unsure, order, np.take_along_axis(squares, order, 1), np.inf)
    return new_near, new_low, len(unsure) if near is not None else 0


def assigned(vectors: DataFrame, books: Codebooks, had: int, keep: int) -> DataFrame:
    """``vectors`` with renewed bounds, after one look at every vector.

    Every task adds rows that hold nothing but ``totals``: for each entry of each
    part, the sum and the number of its vectors, then the misses.
    """
    parts, k, width = books.entries.shape

    def look(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, misses, schema = np.zeros((parts, k, width + 1), np.int64), 0, None
        for batch in found:
            schema = batch.schema
            x = _array(batch["x"], "<i4", parts, width).astype(np.int64)
            near = low = None
            if had:
                near, low = _array(batch["near"], "u1", parts, had), _array(batch["low"], "<f4", parts, had + 1)
            new_near = np.empty((len(x), parts, keep), np.uint8)
            new_low = np.empty((len(x), parts, keep + 1), np.float32)
            error = np.zeros(len(x), np.int64)
            for p in range(parts):
                new_near[:, p], new_low[:, p], missed = assign_part(
                    x[:, p], near[:, p] if had else None, low[:, p] if had else None,
                    books.entries[p], books.moved[p], keep)
                misses += missed
                own = new_near[:, p, 0]
                error += np.square(x[:, p] - books.entries[p][own]).sum(axis=1)
                for c in range(width):
                    sums[p, :, c] += _sum_by(own, x[:, p, c], k)
                sums[p, :, width] += np.bincount(own, minlength=k)
            yield pa.RecordBatch.from_arrays(
                [batch["vec"], batch["label"], batch["x"], _binary(new_near), _binary(new_low),
                 pa.array(error), pa.nulls(len(x), pa.list_(pa.int64()))],
                names=["vec", "label", "x", "near", "low", "error", "totals"])
        if schema:
            yield pa.RecordBatch.from_arrays(
                [*(pa.nulls(1, schema.field(c).type) for c in ("vec", "label", "x")), pa.nulls(1, pa.binary()),
                 pa.nulls(1, pa.binary()), pa.nulls(1, pa.int64()), pa.array([[*sums.ravel().tolist(), misses]])],
                names=["vec", "label", "x", "near", "low", "error", "totals"])

    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    return vectors.mapInArrow(look, f"vec {kinds['vec']}, label {kinds['label']}, x binary, {STATE}, "
                                    "error long, totals array<long>")


def _sum_by(group: np.ndarray, values: np.ndarray, groups: int) -> np.ndarray:
    """Exact sums by group: halves of the values stay exact as floats."""
    high, rest = values >> 13, values & 8191
    return (np.bincount(group, high, groups).astype(np.int64) << 13) + np.bincount(
        group, rest, groups).astype(np.int64)


def learn_codes(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6,
                id_col: str = "vec_id", vector_col: str = "embedding",
                label_col: str = "label") -> tuple[DataFrame, Codebooks | None]:
    """``vec, label, code, error`` of every usable vector, and the codebooks.

    ``code`` holds one byte for each part, the number of its nearest entry; ties
    go to the lower number.  ``error`` is the squared distance to the entries.
    Vectors that are null or hold a null or non-finite component are left out.
    All others must have one length that ``parts`` divides, and components under
    LARGEST / SCALE in size.  Codebooks start from the vectors with the least ids
    (equal ids: the lesser vector; null ids last), so they have fewer entries
    than asked if there are fewer vectors.  An empty table has no codebooks.
    """
    limit = float("inf")
    usable = F.col(vector_col).isNotNull() & F.forall(
        vector_col, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < limit))
    usable = vectors.filter(usable).select(F.col(id_col).alias("vec"), F.col(label_col).alias("label"),
                                           F.col(vector_col).cast("array<double>").alias("v"))
    first = usable.orderBy(F.col("vec").asc_nulls_last(), "v").limit(entries).collect()
    if not first:
        return usable.select("vec", "label", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")), None
    width = len(first[0].v)
    if width % parts or any(len(r.v) != width for r in first):
        raise ValueError(f"all vectors must have one length that {parts} parts divide")
    start = np.floor(np.array([r.v for r in first]) * SCALE).astype(np.int64)
    start = start.reshape(len(first), parts, width // parts).transpose(1, 0, 2)

    def whole(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            v = batch["v"]
            if len(v) and set(v.value_lengths().to_pylist()) != {width}:
                raise ValueError(f"all vectors must have one length; the first has {width} components")
            x = np.floor(v.flatten().to_numpy(zero_copy_only=False).reshape(len(v), width) * SCALE)
            if len(v) and np.abs(x).max(initial=0) >= LARGEST:
                raise ValueError(f"components must be smaller than {LARGEST // SCALE}")
            yield pa.RecordBatch.from_arrays([batch["vec"], batch["label"], _binary(x.astype("<i4"))],
                                             names=["vec", "label", "x"])

    kinds = {f.name: f.dataType.simpleString() for f in usable.schema}
    path = run_folder(vectors.sparkSession, "vectors")
    table = stored(usable.mapInArrow(whole, f"vec {kinds['vec']}, label {kinds['label']}, x binary"), path=path)
    books, had = Codebooks(start, np.zeros(start.shape[:2])), 0
    keep = min(max(2, entries // 4), len(first))
    for number in range(rounds + 1):
        before, path = path, run_folder(vectors.sparkSession, "vector-bounds")
        table = stored(assigned(table, books, had, keep), path=path)
        remove_stored(vectors.sparkSession, before)
        if number < rounds:
            totals = {r.pos: int(r.total) for r in table.filter("totals is not null").select(
                F.posexplode("totals")).groupBy("pos").agg(
                F.sum(F.col("col").cast("decimal(38,0)")).alias("total")).collect()}
            books = _moved(books, totals)
            looked = sum(totals[i] for i in range(width // parts, len(totals) - 1, width // parts + 1))
            shorter = had and keep > max(2, entries // 8) and totals[len(totals) - 1] < MISSES * looked
            had, keep = keep, keep - bool(shorter)
            table = table.filter("totals is null").drop("totals", "error")
    code = F.concat(*[F.substring("near", 1 + p * keep, 1) for p in range(parts)])
    return table.filter("totals is null").select("vec", "label", code.alias("code"), "error"), books


def _moved(books: Codebooks, totals: dict[int, int]) -> Codebooks:
    """Every entry becomes the mean of its vectors, rounded down; unused entries stay."""
    entries = books.entries.copy()
    parts, k, width = entries.shape
    for p in range(parts):
        for e in range(k):
            at = (p * k + e) * (width + 1)
            if n := totals[at + width]:
                entries[p, e] = [totals[at + c] // n for c in range(width)]
    moved = np.sqrt(np.square(entries - books.entries).sum(axis=2)) * (1 + SLACK)
    return Codebooks(entries, moved)


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings, their errors alone and by label, and a digest of the codebooks."""
    coded, books = learn_codes(read_table(spark, folder, "embeddings"))
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    return coded.join(by_label.withColumnRenamed("label", "_label"),
                      F.col("label").eqNullSafe(F.col("_label")), "left").select(
        F.col("vec").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(books.sha256() if books else None).cast("string").alias("codebooks_sha256"))
