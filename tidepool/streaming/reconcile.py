"""Payment reconciliation on two streams, equal to the batch answers at end of input.

App payments and third-party notices are tagged with their side and meet by order.
The rows of an order lie in Spark's state store, each marked as settled or not.  An
entry there holds the orders with one remainder of their hash, so a micro-batch
touches its own orders and the few that share their entries.  Two rules settle rows:

* ``every_pair``: all pairs within the wait match, as soon as both rows are there;
* ``one_to_one_pairs``: a match consumes the waiting row, a repeat replaces it.
  Each outcome depends on the rows before it in time, so a row is settled once
  event time has passed it.

Without an allowed lateness no row counts as passed, since an earlier one may still
come.  What is unsettled at end of input is read from the state store and settled by
the batch operators, so the answer is exact in any order of arrival.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidepool.operators.reconcile import WAIT_MS, one_to_one
from tidepool.session import run_folder
from tidepool.sources.tables import read_table_stream
from tidepool.streaming.groups import hash_group

APP, THIRD_PARTY = 0, 1
OUTCOMES = "order_id string, app_seq long, third_party_seq long, status string"
ORDER_ROWS = "order_ids array<string>, sides array<int>, seqs array<long>, times array<long>, settled array<boolean>"
NEVER = float("-inf")

#: A row of an order: its side and its seq.
Row = tuple[int, int]
#: ``app_seq, third_party_seq, status``.
Outcome = tuple[int | None, int | None, str]
#: From an order's times, its settled rows (to be added to), its new rows, the event time passed and the wait.
Rule = Callable[[dict[Row, int], set[Row], set[Row], float, int], list[Outcome]]


def matched(a: Row, b: Row) -> Outcome:
    app, third_party = sorted((a, b))
    return app[1], third_party[1], "matched"


def missing(row: Row) -> Outcome:
    """The outcome of a row whose other side did not come."""
    side, seq = row
    return (seq, None, "third_party_missing") if side == APP else (None, seq, "app_missing")


def every_pair(times: dict[Row, int], settled: set[Row], new: set[Row], passed: float, wait_ms: int) -> list[Outcome]:
    """All pairs within the wait that a new row is part of, and single rows whose wait has passed."""
    outcomes = []
    in_time = [sorted((ts, row) for row, ts in times.items() if row[0] == side) for side in (APP, THIRD_PARTY)]
    for row in new:
        others = in_time[1 - row[0]]
        first = bisect_left(others, times[row] - wait_ms, key=lambda other: other[0])
        last = bisect_right(others, times[row] + wait_ms, key=lambda other: other[0])
        for _, other in others[first:last]:
            # Two new rows find each other; the app's row reports them.
            if row[0] == APP or other not in new:
                outcomes.append(matched(row, other))
            settled.update((row, other))
    late = [row for row, ts in times.items() if row not in settled and ts + wait_ms < passed]
    settled.update(late)
    return outcomes + [missing(row) for row in late]


def one_to_one_pairs(times: dict[Row, int], settled: set[Row], new: set[Row], passed: float,
                     wait_ms: int) -> list[Outcome]:
    """Outcomes of the rows that event time has passed, taken in the order of time, side and seq."""
    outcomes, waiting = [], None
    for ts, row in sorted((ts, row) for row, ts in times.items() if row not in settled and ts < passed):
        if waiting and times[waiting] + wait_ms < ts:
            outcomes.append(missing(waiting))
            settled.add(waiting)
            waiting = None
        if waiting:
            settled.add(waiting)
            if waiting[0] != row[0]:
                outcomes.append(matched(waiting, row))
                settled.add(row)
                waiting = None
                continue
        waiting = row
    if waiting and times[waiting] + wait_ms < passed:
        outcomes.append(missing(waiting))
        settled.add(waiting)
    return outcomes


def order_tracker(rule: Rule, wait_ms: int, timed: bool):
    """The function that keeps the rows of a group of orders and settles them order by order, by ``rule``.

    Each call costs far more than a row does, so it serves many orders.
    """
    def track(_: tuple[Any, ...], parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        # The times, the settled rows and the new rows of every order.
        orders = defaultdict(lambda: ({}, set(), set()))
        if state.exists:
            for order, side, seq, ts, done in zip(*state.get):
                times, settled, _ = orders[order]
                times[side, seq] = ts
                if done:
                    settled.add((side, seq))
        if not state.hasTimedOut:
            for part in parts:
                for order, side, seq, ts in zip(*(part[c].tolist() for c in ("order_id", "side", "seq", "ts_ms"))):
                    times, _, new = orders[order]
                    if (side, seq) not in times:
                        times[side, seq] = ts
                        new.add((side, seq))
        passed = state.getCurrentWatermarkMs() if timed else NEVER
        outcomes, kept, still_open = [], [], []
        for order, (times, settled, new) in orders.items():
            if new or timed and len(settled) < len(times):
                outcomes += [(order, *outcome) for outcome in rule(times, settled, new, passed, wait_ms)]
            kept += [(order, *row, ts, row in settled) for row, ts in times.items()]
            still_open += [ts for row, ts in times.items() if row not in settled]
        state.update(tuple(map(list, zip(*kept))))
        if timed and still_open:
            state.setTimeoutTimestamp(max(int(passed), min(still_open) + wait_ms))
        if outcomes:
            yield pd.DataFrame(outcomes, columns=["order_id", "app_seq", "third_party_seq", "status"], dtype=object)

    return track


class PaymentStreams:
    """Outcomes of payments, written while both streams run.

    With ``allowed_lateness_ms``, outcomes that need the passing of time are
    reported once the event time of both streams, less that lateness, has passed;
    a row that comes later still could have changed them.  Without it they are
    reported at end of input.  Start the job again on the same ``root`` to go on
    after a stop.  The state keeps every row of every order, since nothing is
    dropped for lateness.
    """

    def __init__(self, spark: SparkSession, rule: Rule = every_pair, wait_ms: int = WAIT_MS,
                 root: str | None = None, allowed_lateness_ms: int | None = None):
        self.spark, self.rule, self.wait_ms = spark, rule, wait_ms
        self.root = root or run_folder(spark, "payment-outcomes")
        self.lateness_ms = allowed_lateness_ms

    def _side(self, events: DataFrame, side: int) -> DataFrame:
        rows = events.where("order_id is not null").select(hash_group("order_id"), "order_id", F.lit(side).alias("side"), "seq", "ts_ms")
        if self.lateness_ms is None:
            return rows
        # A copy of each row moves the clock and ends there; the row itself has
        # no event time, since Spark would drop it if it were late.
        at = F.explode(F.array(F.lit(None).cast("timestamp"), F.timestamp_millis("ts_ms"))).alias("at")
        return rows.select("*", at).withWatermark("at", f"{self.lateness_ms} milliseconds").where("at is null")

    def run(self, app_events: DataFrame, third_party_events: DataFrame, end_of_input: bool = True) -> DataFrame:
        """Read all rows there are; returns all outcomes so far, at ``end_of_input`` with those still open."""
        timed = self.lateness_ms is not None
        pays = app_events.where(F.col("event_type") == "pay")
        outcomes = self._side(pays, APP).unionByName(self._side(third_party_events, THIRD_PARTY)).groupBy(
            "key_group").applyInPandasWithState(
                order_tracker(self.rule, self.wait_ms, timed), OUTCOMES, ORDER_ROWS, "append",
                GroupStateTimeout.EventTimeTimeout if timed else GroupStateTimeout.NoTimeout)
        (outcomes.writeStream.format("parquet").option("path", f"{self.root}/outcomes")
         .option("checkpointLocation", f"{self.root}/checkpoint").trigger(availableNow=True).start()
         .awaitTermination())
        return self.reported().unionByName(self._open_at_end()) if end_of_input else self.reported()

    def reported(self) -> DataFrame:
        """The outcomes that were reported while the streams ran."""
        return self.spark.read.schema(OUTCOMES).parquet(f"{self.root}/outcomes")

    def unsettled(self) -> DataFrame:
        """``order_id, side, seq, ts_ms`` of the rows without an outcome, from the state store."""
        kept = self.spark.read.format("statestore").load(f"{self.root}/checkpoint").select("value.groupState.*")
        return kept.select(F.inline(F.arrays_zip("order_ids", "sides", "seqs", "times", "settled"))).where(
            "not settled").select(F.col("order_ids").alias("order_id"), F.col("sides").alias("side"), F.col("seqs").alias("seq"),
                                  F.col("times").alias("ts_ms"))

    def _open_at_end(self) -> DataFrame:
        rows = self.unsettled()
        if self.rule is one_to_one_pairs:
            rows = rows.withColumns({"event_type": F.lit("pay"), "provider": F.lit(None).cast("string")})
            return one_to_one(rows.where(F.col("side") == APP), rows.where(F.col("side") == THIRD_PARTY), self.wait_ms)
        of_app = F.col("side") == APP
        return rows.select("order_id", F.when(of_app, F.col("seq")).alias("app_seq"),
                           F.when(~of_app, F.col("seq")).alias("third_party_seq"),
                           F.when(of_app, "third_party_missing").otherwise("app_missing").alias("status"))


def payment_reconcile_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Every matching pair of payments and every missing side, from both streams."""
    return PaymentStreams(spark).run(read_table_stream(spark, folder, "app_events"),
                                     read_table_stream(spark, folder, "third_party_events"))


def payment_one_to_one_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Payments matched one to one, from both streams."""
    return PaymentStreams(spark, one_to_one_pairs).run(read_table_stream(spark, folder, "app_events"),
                                                       read_table_stream(spark, folder, "third_party_events"))
