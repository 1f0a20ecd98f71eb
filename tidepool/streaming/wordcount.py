"""Word counts kept current while lines arrive as a stream.

Spark's streaming aggregation keeps the counts in its state store and
checkpoints them with the source progress, so a restart neither loses nor
recounts lines.  In ``update`` mode each micro-batch emits the words whose
counts changed; the latest emission per word is its current count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.wordcount import word_counts
from tidepool.session import run_folder
from tidepool.sources.tables import read_table_stream
from tidepool.streaming.stateful import overwrite_batch


def text_folder_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of plain-text files as a stream of lines (column ``value``)."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path)


class StreamingWordCount:
    """Current counts of all words; start it again on the same ``root`` to go on after a stop."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or run_folder(spark, "streaming-word-count")

    def run(self, lines: DataFrame) -> DataFrame:
        """Count all lines there are; returns the counts of all runs so far."""
        query = (word_counts(lines.select("value")).writeStream.outputMode("update")
                 .option("checkpointLocation", f"{self.root}/checkpoint")
                 .foreachBatch(lambda found, batch: overwrite_batch(found, f"{self.root}/counts", batch))
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        changes = self.spark.read.schema("word string, count long, batch long").parquet(f"{self.root}/counts")
        return changes.groupBy("word").agg(F.max_by("count", "batch").alias("count"))


def text_word_count_stream(spark: SparkSession, folder: str) -> DataFrame:
    return StreamingWordCount(spark).run(read_table_stream(spark, folder, "text_lines"))
