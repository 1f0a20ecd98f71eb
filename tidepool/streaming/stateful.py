"""Per-key running results on streams: sensor alarms, url history, as-of config.

What is known of a sensor or a user lies in Spark's own state store, so a
micro-batch reads and writes the state of its own keys only.  The state of a key
is small: the last level, or the last few urls.  All rows that one key has in a
micro-batch meet in one task; ``max_files_per_trigger`` of the stream bounds them.

Micro-batches follow seq order; a row whose seq is not above the greatest seq that
its key has had is a redelivered copy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidepool.operators.config import CONFIG_TOPIC, config_asof
from tidepool.session import run_folder
from tidepool.sources.tables import read_table_stream

ALARMS = "seq long, id string, vc int, alarm boolean"
HISTORY = "seq long, user string, history array<string>"
CONFIGURED = "seq long, topic string, config_one boolean"
#: Histories that a task hands over together.
ROWS_AT_ONCE = 10_000


def _new_rows(parts: Iterator[pd.DataFrame], value: str, last_seq: int | None) -> tuple[np.ndarray, np.ndarray]:
    """``seq`` and ``value`` of the rows after ``last_seq``, in order and without copies."""
    parts = list(parts)
    seqs, first = np.unique(np.concatenate([p["seq"].to_numpy(np.int64) for p in parts]), return_index=True)
    values = np.concatenate([p[value].to_numpy(object) for p in parts])[first]
    new = slice(0 if last_seq is None else np.searchsorted(seqs, last_seq, "right"), None)
    return seqs[new], values[new]


def level_tracker(threshold: int):
    """The function that keeps a sensor's last level and flags jumps from it."""
    def track(key: tuple[Any, ...], parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last_seq, last_level = state.get if state.exists else (None, None)
        seqs, levels = _new_rows(parts, "vc", last_seq)
        if len(seqs):
            # Levels are 32-bit integers, which doubles hold exactly; a null level is NaN and no jump.
            known = np.append(np.nan if last_level is None else last_level, levels.astype(float))
            state.update((int(seqs[-1]), None if np.isnan(known[-1]) else int(known[-1])))
            yield pd.DataFrame({"seq": seqs, "id": key[0], "vc": pd.array(known[1:], "Int32"),
                                "alarm": np.abs(np.diff(known)) > threshold})

    return track


def url_tracker(n: int):
    """The function that keeps a user's last ``n`` urls and reports them after every visit."""
    def track(key: tuple[Any, ...], parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last_seq, recent = state.get if state.exists else (None, [])
        seqs, urls = _new_rows(parts, "url", last_seq)
        if len(seqs):
            known = [*recent, *urls]
            state.update((int(seqs[-1]), known[-n:]))
            for at in range(0, len(seqs), ROWS_AT_ONCE):
                some = seqs[at:at + ROWS_AT_ONCE]
                ends = range(len(recent) + at + 1, len(recent) + at + len(some) + 1)
                yield pd.DataFrame({"seq": some, "user": key[0],
                                    "history": [known[max(0, end - n):end] for end in ends]})

    return track


class SensorAlarms:
    """Jump alarms for every reading, written as the readings come in.

    Start it again on the same ``root`` to go on after a stop: the file sink and
    the state share one checkpoint, so no reading is lost or reported twice.
    """

    def __init__(self, spark: SparkSession, threshold: int = 10, root: str | None = None):
        self.spark, self.threshold = spark, threshold
        self.root = root or run_folder(spark, "sensor-alarms")

    def run(self, readings: DataFrame) -> DataFrame:
        """Read all readings there are; returns the alarms of all runs so far."""
        alarms = (readings.where("id is not null and seq is not null").select("id", "seq", "vc").groupBy("id")
                  .applyInPandasWithState(level_tracker(self.threshold), ALARMS, "seq long, vc int", "append",
                                          GroupStateTimeout.NoTimeout))
        (alarms.writeStream.format("parquet").option("path", f"{self.root}/alarms")
         .option("checkpointLocation", f"{self.root}/checkpoint").trigger(availableNow=True).start()
         .awaitTermination())
        return self.spark.read.schema(ALARMS).parquet(f"{self.root}/alarms")


def overwrite_batch(found: DataFrame, path: str, batch: int) -> DataFrame:
    """Write one micro-batch to a folder of its own, so that a repeat replaces it; returns it."""
    found.write.mode("overwrite").parquet(f"{path}/batch={batch}")
    return found.sparkSession.read.schema(found.schema).parquet(f"{path}/batch={batch}")


class UrlHistory:
    """Each user's last ``n`` urls after every visit, for sinks that may fail.

    ``deliver`` gets every micro-batch after it is written; if it raises, the job
    starts again from its checkpoint, once for each call of ``run``, and that
    micro-batch is written anew in the same place.
    """

    def __init__(self, spark: SparkSession, n: int = 5, root: str | None = None,
                 deliver: Callable[[DataFrame], None] | None = None):
        self.spark, self.n, self.deliver = spark, n, deliver
        self.root = root or run_folder(spark, "url-history")

    def _write(self, found: DataFrame, batch: int) -> None:
        written = overwrite_batch(found, f"{self.root}/history", batch)
        if self.deliver:
            self.deliver(written)

    def _read_all(self, visits: DataFrame, every: str) -> None:
        found = (visits.where("user is not null and seq is not null").select("user", "seq", "url").groupBy("user")
                 .applyInPandasWithState(url_tracker(self.n), HISTORY, "seq long, urls array<string>", "append",
                                         GroupStateTimeout.NoTimeout))
        query = (found.writeStream.foreachBatch(self._write).option("checkpointLocation", f"{self.root}/checkpoint")
                 .trigger(processingTime=every).start())
        try:
            query.processAllAvailable()
        finally:
            query.stop()

    def run(self, visits: Callable[[], DataFrame], every: str = "5 seconds") -> DataFrame:
        """Read all visits there are, with a checkpoint ``every`` so often; returns all histories so far."""
        try:
            self._read_all(visits(), every)
        except StreamingQueryException:
            self._read_all(visits(), every)
        return self.spark.read.schema(HISTORY).parquet(f"{self.root}/history").select("seq", "user", "history")


class FailsOnce:
    """A delivery that fails at the first url holding ``text``, to rehearse a restart."""

    def __init__(self, text: str):
        self.text, self.failed = text, False

    def __call__(self, histories: DataFrame) -> None:
        hit = F.element_at("history", -1).contains(self.text)
        if not self.failed and not histories.where(hit).isEmpty():
            self.failed = True
            raise RuntimeError(f"delivery failed on a url containing {self.text!r}")


class ConfigStream:
    """Each feed row gets the latest config that arrived before it.

    A config holds for all topics, so it has no key to keep state by.  Every
    micro-batch leaves one row instead, the latest config and the greatest seq, and
    the next micro-batch starts from that row.
    """

    LATEST = "seq long, config struct<seq: long, line: string>"

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or run_folder(spark, "config-stream")

    def _write(self, feed: DataFrame, batch: int) -> None:
        rows = feed.select("seq", "topic", "line")
        seq, config = None, None
        if batch:
            seq, config = feed.sparkSession.read.schema(self.LATEST).parquet(
                f"{self.root}/latest/batch={batch - 1}").first()
        if seq is not None:
            rows = rows.where(F.col("seq") > seq)
        setting = F.when(F.col("topic") == CONFIG_TOPIC, F.struct("seq", "line"))
        newest = rows.agg(F.max("seq"), F.max(setting)).first()
        overwrite_batch(feed.sparkSession.createDataFrame(
            [(newest[0] if newest[0] is not None else seq, newest[1] or config)], self.LATEST),
            f"{self.root}/latest", batch)
        if config:
            rows = rows.unionByName(feed.sparkSession.createDataFrame(
                [(config.seq, CONFIG_TOPIC, config.line)], "seq long, topic string, line string"))
        overwrite_batch(config_asof(rows), f"{self.root}/rows", batch)

    def run(self, feed: DataFrame) -> DataFrame:
        """Read all feed rows there are; returns the rows of all runs so far."""
        (feed.writeStream.foreachBatch(self._write).option("checkpointLocation", f"{self.root}/checkpoint")
         .trigger(availableNow=True).start().awaitTermination())
        return self.spark.read.schema(CONFIGURED).parquet(f"{self.root}/rows").select("seq", "topic", "config_one")


def sensor_alarm_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Jump alarms of all sensors, from the stream of readings."""
    return SensorAlarms(spark).run(read_table_stream(spark, folder, "sensor_readings"))


def checkpointed_history_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Url histories of all users, through one failure of the delivery and a restart."""
    return UrlHistory(spark, deliver=FailsOnce("x")).run(lambda: read_table_stream(spark, folder, "visits"))


def config_mode_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of the feed with the config of its time, from the stream of the feed."""
    return ConfigStream(spark).run(read_table_stream(spark, folder, "feed_lines"))


HISTORY_SQL = """
WITH u AS (SELECT DISTINCT seq, "user", url FROM visits WHERE "user" IS NOT NULL)
SELECT seq, "user",
       list(url) OVER (PARTITION BY "user" ORDER BY seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS history
FROM u"""
