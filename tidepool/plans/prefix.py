"""Running (prefix) computations in arrival order, split so no task holds a whole key.

``Window.partitionBy(key).orderBy(seq)`` puts every row of a key in one task,
and ``Window.orderBy(seq)`` puts the whole table in one.  Instead, rows are cut
into chunks of the arrival order, with bounds chosen so that a chunk holds
about ``rows_per_chunk`` rows of the table.
A prefix value is then

    combine(carry of the key's earlier chunks, running value inside the chunk)

where the carry comes from one small summary row per (key, chunk).  The rows
are shuffled once, on (key, chunk); deduplication by seq, the in-chunk
windows, the summaries and the join with the carry all reuse that
partitioning.  The carry table has one row per (key, chunk): far fewer than
the input where keys are large, nearly as many where they are small.  Adaptive
execution broadcasts it when it is small and sort-merge joins it otherwise.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tidepool.session import work_root

DEFAULT_ROWS_PER_CHUNK = 1 << 20
CHUNK = "_chunk"
#: Pieces with equally many rows that chunks are measured in.
PIECES = 32


class ChunkLayout(NamedTuple):
    """Pieces ``(start, span, first chunk)`` in ascending order, and the highest value."""

    pieces: list[tuple]
    highest: float

    def chunk_of(self, value: Column) -> Column:
        """The chunk that holds a value; chunks are numbered in the order of values."""
        value = F.greatest(F.least(value, F.lit(self.highest)), F.lit(self.pieces[0][0]))
        return F.coalesce(*[
            F.when(value >= F.lit(start), F.lit(first) + F.floor((value - F.lit(start)) / F.lit(span)))
            for start, span, first in reversed(self.pieces)]).cast("bigint")


def chunk_layout(df: DataFrame, order: str, rows_per_chunk: int) -> ChunkLayout:
    """Chunks of about ``rows_per_chunk`` rows each, from one small aggregate.

    Approximate quantiles cut the values into up to ``PIECES`` pieces with
    equally many rows, and each piece is cut into equal ranges, so one far-off
    value stretches the chunks of its own piece only.  Fractional columns are
    measured over finite values; infinities fall into the first or last chunk.
    """
    c = F.col(order)
    fractional = isinstance(df.schema[order].dataType, (DoubleType, FloatType))
    if fractional:
        c = F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)
    highest, n, cuts = df.agg(
        F.max(c), F.count(c), F.percentile_approx(c, [i / PIECES for i in range(PIECES)])).first()
    if not n:
        return ChunkLayout([(0, 1, 0)], 0)
    chunks = math.ceil(n / rows_per_chunk)
    pieces = min(PIECES, chunks)
    starts = sorted({cuts[i * PIECES // pieces] for i in range(pieces)})
    parts = math.ceil(chunks / pieces)
    spans = [(end - start) / parts if fractional else math.ceil((end - start) / parts)
             for start, end in zip(starts, [*starts[1:], highest])]
    return ChunkLayout([(start, span or 1, i * (parts + 1))
                        for i, (start, span) in enumerate(zip(starts, spans))], highest)


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage between two scan passes with a reliable checkpoint.

    A pass reads the rows twice (windows and summaries), so chained passes
    would recompute earlier ones once per branch.  The checkpoint goes to the
    shared checkpoint folder and keeps the rows' partitioning; the rows are
    held in storage only while the checkpoint is written, so they are
    computed once.
    """
    work_root(df.sparkSession)
    kept = df.persist()
    out = kept.checkpoint(eager=True)
    kept.unpersist()
    return out


def last_n(arr: Column, n: int) -> Column:
    """The last ``n`` elements of an array (all of it when shorter)."""
    return F.slice(arr, F.greatest(F.size(arr) - F.lit(n) + F.lit(1), F.lit(1)), n)


class ChunkedScan:
    """Rows of ``df`` split by key and chunk of ``order``, one row per ``unique`` value.

    Chunks are ranges of the first ``order`` column; ``unique`` (default: the
    ``order`` columns) identifies a row, so copies are dropped.

    ``keys`` may be empty for a scan over the whole table.  ``layout`` lets
    several scans over the same arrival order share one chunking.  Rows with a
    null key or order value are not scanned; callers filter them or rely on
    the table's guarantee.  The filter is explicit so that the rows and the
    summaries read one and the same shuffle.
    """

    def __init__(self, df: DataFrame, keys: list[str], order: str | list[str] = "seq",
                 rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
                 layout: ChunkLayout | None = None, unique: list[str] | None = None):
        self.keys = list(keys)
        self.order = [order] if isinstance(order, str) else list(order)
        self.part = self.keys + [CHUNK]
        chunk_on = self.order[0]
        self.layout = layout or chunk_layout(df, chunk_on, rows_per_chunk)
        present = F.col(chunk_on).isNotNull()
        for k in self.keys:
            present = present & F.col(k).isNotNull()
        self.source = df.where(present).withColumn(CHUNK, self.layout.chunk_of(F.col(chunk_on)))
        self.rows = (self.source.repartition(*[F.col(c) for c in self.part])
                     .dropDuplicates(self.part + (unique or self.order)))

    def ordered(self) -> WindowSpec:
        """Rows of one (key, chunk) in order."""
        return Window.partitionBy(*self.part).orderBy(*self.order)

    def running(self, lower: int = Window.unboundedPreceding, upper: int = Window.currentRow) -> WindowSpec:
        return self.ordered().rowsBetween(lower, upper)

    def carry(self, rows: DataFrame, summary: list[Column],
              carried: Callable[[WindowSpec, WindowSpec], list[Column]],
              from_source: bool = False) -> DataFrame:
        """Attach values carried in from each key's earlier chunks.

        ``summary`` aggregates one (key, chunk); ``carried`` turns the summary
        rows into carry columns, given the summaries of a key ordered by chunk
        and the frame of all earlier chunks.  A summary that copies cannot
        change (maxima, minima, sets) may be taken ``from_source``: it is then
        aggregated map-side before its own small shuffle, instead of reading
        the shuffled rows.
        """
        base = self.source if from_source else rows
        sums = base.groupBy(*self.part).agg(*summary)
        by_key = Window.partitionBy(*self.keys).orderBy(CHUNK)
        earlier = by_key.rowsBetween(Window.unboundedPreceding, -1)
        carry = sums.select(*self.part, *carried(by_key, earlier))
        return rows.join(carry, self.part, "left")
