"""Tumbling-window metrics on the click stream, emitted once each window closes.

Lateness is exact and per row: a row is late when some row that arrived
before it (smaller seq) has an event time at or past the end of its window.
Spark's built-in watermark moves once per micro-batch, so it would keep late
rows that arrive in the same batch as the row that made them late; instead
each micro-batch is classified with the chunked prefix maximum used in batch
(``with_prior_max``) seeded with the greatest event time of earlier batches.

The stream drops a row only if its seq was delivered before, which Spark keeps
in its own state.  State per job: that clock (greatest ts and seq) and the
partial aggregates of windows still open, one version per batch.

Files may arrive in any order.  A file with smaller seqs than one read before
changes which rows were late, in windows that have been emitted already.  The
clock notes that, and at end of input the windows are then counted again from the
rows of all batches, each judged by its seq.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.time import window_start_ms
from tidepool.operators.lateness import with_prior_max
from tidepool.operators.windows import rank_urls
from tidepool.sources.tables import read_table_stream
from tidepool.streaming.engine import FINAL, MicroBatchJob

WINDOW_MS = 10_000
CLOCK_SCHEMA = "max_ts bigint, max_seq bigint, mixed boolean"


class Clock(NamedTuple):
    """What a job has read: the greatest time and seq, and whether seqs of batches were mixed up."""

    max_ts: int | None = None
    max_seq: int | None = None
    mixed: bool = False


def _clock(job: MicroBatchJob, batch_id: int) -> Clock:
    state = job.state("clock", batch_id)
    row = state.first() if state is not None else None
    return Clock(*row) if row else Clock()


def _rows_if_mixed(job: MicroBatchJob, columns: list[str]) -> DataFrame | None:
    """The rows of all batches if some came after greater seqs; None if all came in order."""
    if not _clock(job, 2**62).mixed:
        return None
    kinds = {"seq": "bigint", "ts_ms": "bigint"}
    return job.all_state("rows", 2**62, ", ".join(f"{c} {kinds.get(c, 'string')}" for c in columns))


def fresh_rows(batch: DataFrame, columns: list[str]) -> DataFrame:
    """The columns of a micro-batch that a job needs; copies are gone already."""
    return batch.select(*dict.fromkeys(["seq"] + columns))


def classify_batch(rows: DataFrame, prior_ts: int | None, columns: list[str],
                   size_ms: int = WINDOW_MS) -> DataFrame:
    """Add window_start_ms and ``prior``, the greatest earlier event time."""
    ranked = with_prior_max(rows, columns)
    prior = F.col("prior_max_ts") if prior_ts is None else F.greatest(
        F.col("prior_max_ts"), F.lit(prior_ts))
    return (ranked.withColumn("prior", prior)
            .withColumn("window_start_ms", window_start_ms("ts_ms", size_ms)))


def _advance_clock(job: MicroBatchJob, batch_id: int, rows: DataFrame, prior: Clock) -> int | None:
    seen = rows.agg(F.max("ts_ms").alias("t"), F.max("seq").alias("s"), F.min("seq").alias("first")).first()
    greatest = lambda *values: max([v for v in values if v is not None], default=None)
    mixed = prior.mixed or None not in (prior.max_seq, seen.first) and seen.first < prior.max_seq
    now = Clock(greatest(prior.max_ts, seen.t), greatest(prior.max_seq, seen.s), mixed)
    job.put_state("clock", batch_id, job.spark.createDataFrame([now], CLOCK_SCHEMA))
    return now.max_ts


class ClosingWindows:
    """Per-window partial state, emitted through ``finish`` when a window closes.

    ``partial`` turns kept rows into partial rows keyed by window_start_ms;
    ``merge`` combines partial rows of the same key; ``finish`` turns closed
    partial rows into output rows.
    """

    def __init__(self, spark: SparkSession, name: str, columns: list[str],
                 partial: Callable[[DataFrame], DataFrame],
                 merge: Callable[[DataFrame], DataFrame],
                 finish: Callable[[DataFrame], DataFrame],
                 size_ms: int = WINDOW_MS, root: str | None = None):
        self.job = MicroBatchJob(spark, name, root)
        self.columns, self.size_ms = columns, size_ms
        self.partial, self.merge, self.finish = partial, merge, finish

    def _on_time(self, rows: DataFrame, prior_ts: int | None) -> DataFrame:
        classified = classify_batch(rows, prior_ts, self.columns, self.size_ms)
        end = F.col("window_start_ms") + F.lit(self.size_ms)
        return classified.where(F.col("prior").isNull() | (F.col("prior") < end))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        prior = _clock(self.job, batch_id)
        rows = self.job.append_state("rows", batch_id, fresh_rows(batch, ["ts_ms"] + self.columns))
        end = F.col("window_start_ms") + F.lit(self.size_ms)
        parts = self.partial(self._on_time(rows, prior.max_ts))
        previous = self.job.state("open", batch_id)
        if previous is not None:
            parts = previous.unionByName(parts)
        merged = self.merge(parts)
        max_ts = _advance_clock(self.job, batch_id, rows, prior)
        merged = self.job.put_state("open_staged", batch_id, merged)
        closed = F.lit(max_ts is not None) & (end <= F.lit(max_ts if max_ts is not None else 0))
        self.job.emit("windows", batch_id, self.finish(merged.where(closed)))
        self.job.put_state("open", batch_id, merged.where(~closed))

    def run(self, stream: DataFrame, end_of_input: bool = True) -> DataFrame:
        """Process all available input; at end of input every open window closes."""
        self.job.run(stream, self.process)
        rows = _rows_if_mixed(self.job, ["seq", "ts_ms", *self.columns]) if end_of_input else None
        if rows is not None:
            self.job.emit("recounted", FINAL, self.finish(self.merge(self.partial(self._on_time(rows, None)))))
            return self.job.output("recounted")
        remaining = self.job.latest_state("open")
        if end_of_input and remaining is not None:
            self.job.emit("windows", FINAL, self.finish(remaining))
        return self.job.output("windows")


def _bounds(size_ms: int) -> list:
    return [F.col("window_start_ms"),
            (F.col("window_start_ms") + F.lit(size_ms)).cast("bigint").alias("window_end_ms")]


def url_views_job(spark: SparkSession, size_ms: int = WINDOW_MS, root: str | None = None) -> ClosingWindows:
    def partial(rows):
        return (rows.where(F.col("url").isNotNull()).groupBy("window_start_ms", "url")
                .agg(F.count(F.lit(1)).alias("views")))

    def merge(parts):
        return parts.groupBy("window_start_ms", "url").agg(F.sum("views").cast("bigint").alias("views"))

    def finish(closed):
        return closed.select(*_bounds(size_ms), "url", "views")

    return ClosingWindows(spark, "url_views_stream", ["url"], partial, merge, finish, size_ms, root)


def top_urls_job(spark: SparkSession, size_ms: int = WINDOW_MS, n: int = 3,
                 root: str | None = None) -> ClosingWindows:
    base = url_views_job(spark, size_ms, root)
    counts_finish = base.finish
    base.finish = lambda closed: rank_urls(counts_finish(closed), n)
    return base


def unique_visitors_job(spark: SparkSession, size_ms: int = WINDOW_MS,
                        root: str | None = None) -> ClosingWindows:
    def partial(rows):
        return rows.select("window_start_ms", "user").distinct()

    def merge(parts):
        return parts.distinct()

    def finish(closed):
        return (closed.groupBy("window_start_ms").agg(F.count_distinct("user").alias("uv"))
                .select(*_bounds(size_ms), "uv"))

    return ClosingWindows(spark, "unique_visitors_stream", ["user"], partial, merge, finish,
                          size_ms, root)


def _visits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table_stream(spark, folder, "visits").dropDuplicates(["seq"])


def url_views_stream(spark: SparkSession, folder: str) -> DataFrame:
    return url_views_job(spark).run(_visits(spark, folder))


def top_urls_stream(spark: SparkSession, folder: str) -> DataFrame:
    return top_urls_job(spark).run(_visits(spark, folder))


def unique_visitors_stream(spark: SparkSession, folder: str) -> DataFrame:
    return unique_visitors_job(spark).run(_visits(spark, folder))


class LateWindowCounts:
    """Per-user window counts with allowed lateness and a side output of too-late rows.

    A window's count is emitted when the window closes and again for every
    accepted late row; later emissions supersede earlier ones.  A window
    leaves the state once no row can change it (``M >= end + lateness``).
    """

    def __init__(self, spark: SparkSession, size_ms: int = WINDOW_MS, delay_ms: int = 0,
                 lateness_ms: int = 5_000, root: str | None = None):
        self.job = MicroBatchJob(spark, "late_window_counts_stream", root)
        self.size_ms, self.delay_ms, self.lateness_ms = size_ms, delay_ms, lateness_ms

    def process(self, batch: DataFrame, batch_id: int) -> None:
        prior = _clock(self.job, batch_id)
        prior_ts = prior.max_ts
        rows = self.job.append_state("rows", batch_id, fresh_rows(batch, ["ts_ms", "user", "url"]))
        end = F.col("window_start_ms") + F.lit(self.size_ms)
        c = self.job.put_state("classified", batch_id, self._classified(rows, prior_ts))
        self.job.emit("too_late", batch_id, c.where("_too_late").select(*self.LATE))
        fresh = self._clicks(c)
        previous = self.job.state("counts", batch_id)
        merged = fresh.withColumn("_touched", F.lit(True))
        if previous is not None:
            merged = previous.withColumn("_touched", F.lit(False)).unionByName(merged)
        merged = merged.groupBy("window_start_ms", "user").agg(
            F.sum("clicks").cast("bigint").alias("clicks"), F.max("_touched").alias("_touched"))
        max_ts = _advance_clock(self.job, batch_id, rows, prior)
        merged = self.job.put_state("counts_staged", batch_id, merged)
        wm_now = F.lit((max_ts if max_ts is not None else 0) - self.delay_ms)
        closed = F.lit(max_ts is not None) & (wm_now >= end)
        was_closed = F.lit(prior_ts is not None) & (
            F.lit((prior_ts if prior_ts is not None else 0) - self.delay_ms) >= end)
        emit = closed & (F.col("_touched") | ~was_closed)
        self.job.emit("counts", batch_id, merged.where(emit).select(
            *_bounds(self.size_ms), "user", "clicks"))
        done = F.lit(max_ts is not None) & (wm_now >= end + F.lit(self.lateness_ms))
        self.job.put_state("counts", batch_id, merged.where(~done).drop("_touched"))

    LATE = ("seq", "user", "url", "ts_ms", "window_start_ms")

    def _classified(self, rows: DataFrame, prior_ts: int | None) -> DataFrame:
        c = classify_batch(rows, prior_ts, ["user", "url"], self.size_ms)
        closed = F.col("window_start_ms") + F.lit(self.size_ms + self.lateness_ms)
        return c.withColumn("_too_late", F.col("prior").isNotNull() & (
            F.col("prior") - F.lit(self.delay_ms) >= closed))

    def _clicks(self, classified: DataFrame) -> DataFrame:
        return (classified.where(~F.col("_too_late") & F.col("user").isNotNull())
                .groupBy("window_start_ms", "user").agg(F.count(F.lit(1)).alias("clicks")))

    def run(self, stream: DataFrame, end_of_input: bool = True) -> tuple[DataFrame, DataFrame]:
        self.job.run(stream, self.process)
        rows = _rows_if_mixed(self.job, ["seq", "ts_ms", "user", "url"]) if end_of_input else None
        if rows is not None:
            c = self._classified(rows, None)
            self.job.emit("recounted", FINAL, self._clicks(c).select(*_bounds(self.size_ms), "user", "clicks"))
            self.job.emit("recounted_late", FINAL, c.where("_too_late").select(*self.LATE))
            return self.job.output("recounted"), self.job.output("recounted_late")
        remaining = self.job.latest_state("counts")
        if end_of_input and remaining is not None:
            self.job.emit("counts", FINAL, remaining.select(*_bounds(self.size_ms), "user", "clicks"))
        latest = (self.job.output_with_batch("counts")
                  .groupBy("window_start_ms", "window_end_ms", "user")
                  .agg(F.max_by("clicks", "batch").alias("clicks")))
        return latest, self.job.output("too_late")


def late_window_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    counts, _ = LateWindowCounts(spark).run(_visits(spark, folder))
    return counts
