"""Groups of visitors who use the shop in similar ways.

Visitors are compared by how often they open each page of the way to a payment.
Many have the same counts, so k-means works on the different counts, weighted by
their visitors: its input stays small however many visitors there are, and equal
visitors always share a segment.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.sessions import page
from tidepool.plans.snapshot import written_once
from tidepool.sources.tables import read_table

#: The counted pages, by the name of their count.
PAGES = {"home": "/home", "detail": "/detail", "cart": "/cart", "pay": "/pay"}
SEGMENTS = 5
#: Searches from different random starts, of which the best counts.
STARTS = 8


def page_counts(visits: DataFrame) -> DataFrame:
    """``user`` and how often each of ``PAGES`` was opened; copies and null users are left out."""
    rows = visits.where("user is not null").select("seq", "user", page().alias("page")).dropDuplicates(["seq"])
    return rows.groupBy("user").agg(*(F.count_if(F.col("page") == url).alias(name) for name, url in PAGES.items()))


def segments(users: DataFrame, k: int = SEGMENTS, starts: int = STARTS) -> DataFrame:
    """``users`` of ``page_counts`` with a ``segment`` from 1 on; with fewer different counts, each is a segment."""
    counts = written_once(users.groupBy(*PAGES).agg(F.count(F.lit(1)).cast("double").alias("users")), "page-counts")
    few = counts.limit(k + 1).collect()
    if len(few) <= k:
        numbered = [(*(row[name] for name in PAGES), i) for i, row in enumerate(few, 1)]
        found = users.sparkSession.createDataFrame(
            numbered, ", ".join(f"{name} long" for name in PAGES) + ", segment int")
    else:
        logs = counts.select("*", *(F.log1p(name).alias(f"log_{name}") for name in PAGES))
        points = VectorAssembler(inputCols=[f"log_{name}" for name in PAGES], outputCol="point").transform(logs).cache()
        fits = [KMeans(k=k, featuresCol="point", weightCol="users", predictionCol="segment", seed=seed, maxIter=200,
                       tol=1e-9).fit(points) for seed in range(starts)]
        # A start that leaves a segment empty is worth less than any that fills all.
        best = min(fits, key=lambda fit: (fit.summary.clusterSizes.count(0), fit.summary.trainingCost))
        found = written_once(best.transform(points).select(*PAGES, (F.col("segment") + 1).alias("segment")), "segments")
        points.unpersist()
    return users.join(found, list(PAGES)).select("user", *PAGES, "segment")


def visitor_segments(spark: SparkSession, folder: str) -> DataFrame:
    """The segment of every visitor."""
    return segments(written_once(page_counts(read_table(spark, folder, "visits")), "visitor-page-counts"))
