"""Alerts on orders that stay unpaid, raised while the order stream runs.

What is known of each order lives in Spark's own state store, where a group holds
the orders with one remainder of their hash, and an event-time timeout wakes a group
when the stream's clock has passed its first deadline.  The clock is the greatest
event time so far, whatever the order.

Every event enters the stateful step twice.  As a *fact* it carries no event
time, since Spark would drop late events, and a late payment still counts.  As a
*tick* it carries only its event time: ticks move the watermark, and those that
are not late tell which event moved the clock past a deadline.  Ticks are kept
per micro-batch, because timeouts fire in the batch after.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidepool.plans.prefix import ChunkedScan
from tidepool.session import run_folder
from tidepool.sources.tables import read_table_stream
from tidepool.streaming.groups import hash_group

WAIT_MS = 900_000
ORDER_STATE = ("order_ids array<string>, opened_seqs array<long>, created_ms array<long>, closed_seqs array<long>, "
               "decided array<boolean>")
FOUND = "order_id string, created_ms long, opened_seq long, closed_seq long, tick_seq long, tick_ms long"
FOUND_COLUMNS = [c.split()[0] for c in FOUND.split(", ")]


def order_tracker(wait_ms: int):
    """The function that keeps a group of orders: it passes ticks on and reports the orders that are due.

    Each call costs far more than a row does, so it serves many orders, and it works
    on plain values.
    """
    def track(_: tuple[Any, ...], parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        orders = {order: known for order, *known in zip(*state.get)} if state.exists else {}
        rows = []
        if not state.hasTimedOut:
            for events in parts:
                values = (events[c].tolist() for c in ("order_id", "seq", "event_type", "ts_ms"))
                for order, seq, kind, ms, fact in zip(*values, events["at"].isna().tolist()):
                    if not fact:
                        rows.append((None, None, None, None, seq, ms))
                        continue
                    known = orders.setdefault(order, [None, None, None, False])
                    opened, _, closed, decided = known
                    if kind == "create" and not decided and (opened is None or seq < opened):
                        known[:2] = seq, ms
                    elif kind in ("pay", "cancel") and (closed is None or seq < closed):
                        known[2] = seq
        clock, deadlines = state.getCurrentWatermarkMs(), []
        for order, known in orders.items():
            opened, created, closed, decided = known
            if opened is None or decided:
                continue
            if created + wait_ms < clock:
                known[3] = True
                rows.append((order, created, opened, closed, None, None))
            else:
                deadlines.append(created + wait_ms)
        if deadlines:
            state.setTimeoutTimestamp(min(deadlines))
        state.update((list(orders), *map(list, zip(*orders.values()))) if orders else ([],) * 5)
        if rows:
            yield pd.DataFrame(rows, columns=FOUND_COLUMNS, dtype=object)

    return track


def with_deciding_seq(due: DataFrame, ticks: DataFrame, wait_ms: int) -> DataFrame:
    """``due`` orders with ``decided_seq``: the first event, from the opening one on, past the deadline.

    Ticks and deadlines are put in one descending order of time, where the least
    ``seq`` of the ticks before a deadline is the event sought.
    """
    line = due.select((-(F.col("created_ms") + wait_ms)).alias("at"), F.lit(0).alias("tick"),
                      F.col("opened_seq").alias("seq"), "order_id", "created_ms", "closed_seq").unionByName(
        ticks.select((-F.col("tick_ms")).alias("at"), F.lit(1).alias("tick"), F.col("tick_seq").alias("seq")),
        allowMissingColumns=True)
    scan = ChunkedScan(line, [], ["at", "tick", "seq"])
    seq = F.when(F.col("tick") == 1, F.col("seq"))
    inside = scan.rows.withColumn("inside", F.min(seq).over(scan.running()))
    passed = scan.carry(inside, [F.min(seq).alias("least")],
                        lambda by_key, earlier: [F.min("least").over(earlier).alias("before")])
    return passed.filter("tick = 0").select(
        "order_id", "created_ms", "closed_seq",
        F.greatest("seq", F.least("inside", "before")).alias("decided_seq"))


class UnpaidOrderAlerts:
    """Alerts for orders neither paid nor cancelled within ``wait_ms`` of their creation.

    Start it again on the same ``root`` after a stop: it goes on where it was, and
    a batch that is repeated writes its alerts to the same place.  The state keeps
    four values for every order ever seen, so that a repeated creation of an old
    order raises no second alert.
    """

    def __init__(self, spark: SparkSession, wait_ms: int = WAIT_MS, root: str | None = None):
        self.spark, self.wait_ms = spark, wait_ms
        self.root = root or run_folder(spark, "unpaid-order-alerts")

    def _write(self, found: DataFrame, batch: int) -> None:
        found = found.persist()
        found.filter("tick_seq is not null").select("tick_seq", "tick_ms").write.mode("overwrite").parquet(
            f"{self.root}/ticks/batch={batch}")
        due = found.filter("order_id is not null")
        if batch:
            ticks = found.sparkSession.read.schema("tick_seq long, tick_ms long").parquet(
                f"{self.root}/ticks/batch={batch - 1}")
            alerts = with_deciding_seq(due, ticks, self.wait_ms)
            alerts.filter("closed_seq is null or closed_seq > decided_seq").select(
                "order_id", "created_ms", "decided_seq").write.mode("overwrite").parquet(
                f"{self.root}/alerts/batch={batch}")
        found.unpersist()

    def run(self, events: DataFrame) -> DataFrame:
        """Read all events there are, in ``seq`` order by micro-batch; returns all alerts so far."""
        time = F.timestamp_millis("ts_ms")
        both = events.select(hash_group("order_id"), "order_id", "seq", "event_type", "ts_ms",
                             F.explode(F.array(F.lit(None).cast("timestamp"), time)).alias("at"))
        found = both.withWatermark("at", "0 seconds").groupBy("key_group").applyInPandasWithState(
            order_tracker(self.wait_ms), FOUND, ORDER_STATE, "append", GroupStateTimeout.EventTimeTimeout)
        query = (found.writeStream.foreachBatch(self._write).option("checkpointLocation", f"{self.root}/checkpoint")
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        return self.alerts()

    def alerts(self) -> DataFrame:
        return self.spark.read.schema("order_id string, created_ms long, decided_seq long").option(
            "recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").parquet(f"{self.root}/alerts")


def unpaid_order_alerts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts for all orders of the app's event stream."""
    return UnpaidOrderAlerts(spark).run(read_table_stream(spark, folder, "app_events"))


ALERTS_SQL = """
WITH e AS (SELECT DISTINCT seq, order_id, event_type, ts_ms FROM app_events),
     c AS (SELECT order_id, min(seq) AS opened, arg_min(ts_ms, seq) AS created_ms
           FROM e WHERE event_type = 'create' GROUP BY order_id),
     k AS (SELECT seq, max(ts_ms) OVER (ORDER BY seq) AS clock FROM e),
     d AS (SELECT order_id, created_ms, min(k.seq) AS decided_seq
           FROM c JOIN k ON k.seq >= c.opened AND k.clock > c.created_ms + 900000 GROUP BY ALL)
SELECT * FROM d WHERE NOT EXISTS (
  SELECT 1 FROM e WHERE e.order_id = d.order_id AND event_type IN ('pay', 'cancel') AND e.seq <= d.decided_seq)"""
