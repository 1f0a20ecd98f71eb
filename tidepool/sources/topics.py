"""Message-topic sources and sinks (Kafka), with a file outbox where no broker is given.

Reading: the topic's values as text, resuming from the checkpoint's saved
offsets, else from the newest records.  Writing: Spark's Kafka sink, which
flushes its producer at every micro-batch commit (at least once).  The Kafka
connector is a separate Spark package; it is looked up at call time.

Without servers the same records go to an outbox folder through Spark's file
sink: one Parquet row per record, exactly once per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.text import visit_json

_KAFKA_PROVIDER = "org.apache.spark.sql.kafka010.KafkaSourceProvider"


def kafka_available(spark: SparkSession) -> bool:
    try:
        spark._jvm.java.lang.Class.forName(_KAFKA_PROVIDER)
        return True
    except Exception:
        return False


def _require_topic(topic: str | None) -> str:
    if not topic or not topic.strip():
        raise ValueError("a topic name is required")
    return topic


def topic_source(spark: SparkSession, servers: str, topic: str, group: str | None = None) -> DataFrame:
    """Values of ``topic`` as text; saved offsets win, else the newest records."""
    _require_topic(topic)
    if not kafka_available(spark):
        raise RuntimeError("the Spark Kafka connector is not on the classpath")
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", "latest"))
    if group:
        reader = reader.option("kafka.group.id", group)
    return reader.load().select("topic", F.col("value").cast("string").alias("value"))


def visit_records(visits: DataFrame, keyed: bool = False) -> DataFrame:
    """Topic records for visits: JSON value, and the user's UTF-8 bytes as key if ``keyed``."""
    value = visit_json().alias("value")
    if keyed:
        return visits.select(F.encode("user", "UTF-8").alias("key"), value)
    return visits.select(value)


def publish(records: DataFrame, checkpoint: str, servers: str | None = None,
            topic: str | None = None, outbox: str | None = None,
            trigger: dict | None = None):
    """Start a streaming write of ``records`` to a topic, or to ``outbox`` without servers."""
    trigger = trigger or {"processingTime": "5 seconds"}
    writer = records.writeStream.option("checkpointLocation", checkpoint).trigger(**trigger)
    if servers:
        if not kafka_available(records.sparkSession):
            raise RuntimeError("the Spark Kafka connector is not on the classpath")
        return (writer.format("kafka").option("kafka.bootstrap.servers", servers)
                .option("topic", _require_topic(topic)).start())
    if not outbox:
        raise ValueError("either servers and topic or an outbox folder is required")
    return writer.format("parquet").option("path", outbox).start()
