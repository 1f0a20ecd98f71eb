"""Timers that fire by the clock while visits stream in.

Every visit is passed on unchanged and sets a timer for its user.  Pending timers
lie in Spark's state store, and a processing-time timeout wakes a user even if no
further visit arrives.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidepool.session import run_folder

FIRED = "user string, fire_ms long, fired_ms long"


def user_timers(delay_ms: int):
    """The function that keeps one user's pending timers: it reports those that are due."""
    def wake(key: tuple[Any, ...], parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        now = state.getCurrentProcessingTimeMs()
        pending = set(state.get[0]) if state.exists else set()
        if not state.hasTimedOut:
            for visits in parts:
                pending.update(int(t) + delay_ms for t in visits["set_ms"])
        due = sorted(t for t in pending if t <= now)
        pending = sorted(pending.difference(due))
        if pending:
            state.update((pending,))
            state.setTimeoutDuration(max(1, pending[0] - now))
        elif state.exists:
            state.remove()
        if due:
            yield pd.DataFrame({"user": [key[0]] * len(due), "fire_ms": due, "fired_ms": [now] * len(due)})

    return wake


class VisitTimers:
    """A running job with two outputs: all visits, unchanged, and the timers that fired.

    A timer is due ``delay_ms`` after the moment its visit was read; timers of one
    user at the same millisecond fire once.  Visits without a user set none.  Start
    the job again on the same ``root`` to go on after a stop.
    """

    def __init__(self, spark: SparkSession, delay_ms: int = 5_000, root: str | None = None):
        self.spark, self.delay_ms = spark, delay_ms
        self.root = root or run_folder(spark, "visit-timers")

    def start(self, visits: DataFrame, every: str = "1 second") -> list[StreamingQuery]:
        """Start both outputs; the caller stops the queries."""
        now = F.unix_millis(F.current_timestamp())
        fired = (visits.where(F.col("user").isNotNull()).select("user", now.alias("set_ms")).groupBy("user")
                 .applyInPandasWithState(user_timers(self.delay_ms), FIRED, "pending array<long>", "append",
                                         GroupStateTimeout.ProcessingTimeTimeout))
        return [df.writeStream.format("parquet").option("path", f"{self.root}/{name}")
                .option("checkpointLocation", f"{self.root}/{name}-checkpoint").trigger(processingTime=every).start()
                for name, df in (("visits", visits), ("fired", fired))]

    def output(self, name: str) -> DataFrame:
        """What ``visits`` or ``fired`` holds so far."""
        return self.spark.read.parquet(f"{self.root}/{name}")
