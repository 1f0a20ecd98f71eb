"""The chance that a session ends in a payment, known at its first visit.

A logistic regression learns from the sessions of earlier days.  It sees the
landing page and what the user did before, and is saved so that later sessions
can be scored without learning again.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.time import window_start_ms
from tidepool.operators.sessions import DAY_MS, page, with_sessions
from tidepool.plans.snapshot import written_once
from tidepool.session import run_folder
from tidepool.sources.tables import read_table

NUMBERS = ("past_sessions", "past_views", "views_a_session", "past_share", "pause")
SCORED = "user string, session_start_ms long, purchased boolean, probability double"


def labelled_sessions(visits: DataFrame, goal: str = "/pay") -> DataFrame:
    """One row per session of ``with_sessions``: ``purchased``, and what was known at its first visit.

    Only earlier sessions of the user count, and their outcomes only from earlier
    days.  A user has few sessions, since pauses divide them, however many visits.
    """
    place = F.struct("ts_ms", "seq")
    sessions = visits.withColumn("page", page()).groupBy("user", "session_start_ms").agg(
        F.count(F.lit(1)).alias("views"), F.max("ts_ms").alias("end"), F.min_by("page", place).alias("landing"),
        F.count_if(F.col("page") == goal).alias("goals"))
    sessions = sessions.select(
        "user", "session_start_ms", "views", "end", F.coalesce("landing", F.lit("none")).alias("landing"),
        window_start_ms("session_start_ms", DAY_MS).alias("day"),
        (F.col("goals") > F.when(F.col("landing") == goal, 1).otherwise(0)).alias("purchased"))
    before = Window.partitionBy("user").orderBy("session_start_ms").rowsBetween(Window.unboundedPreceding, -1)
    days_before = Window.partitionBy("user").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    known = lambda c, window: F.coalesce(c.over(window), F.lit(0)).cast("double")
    count, views = known(F.count(F.lit(1)), before), known(F.sum("views"), before)
    bought, settled = known(F.count_if("purchased"), days_before), known(F.count(F.lit(1)), days_before)
    pause = F.coalesce(F.col("session_start_ms") - F.max("end").over(before), F.lit(DAY_MS)) / DAY_MS
    return sessions.select(
        "user", "session_start_ms", "day", "landing", "purchased", F.log1p(count).alias("past_sessions"),
        F.log1p(views).alias("past_views"), F.log1p(views / (count + 1)).alias("views_a_session"),
        ((bought + 0.5) / (settled + 1)).alias("past_share"), pause.cast("double").alias("pause"))


def learn_purchases(sessions: DataFrame, path: str) -> PipelineModel:
    """Learn from labelled sessions and save the model under ``path``."""
    steps = [FeatureHasher(inputCols=["landing", *NUMBERS], outputCol="features", numFeatures=1 << 12),
             LogisticRegression(labelCol="label", maxIter=50, regParam=1e-3)]
    model = Pipeline(stages=steps).fit(sessions.withColumn("label", F.col("purchased").cast("double")))
    model.write().save(path)
    return model


def score_sessions(sessions: DataFrame, path: str) -> DataFrame:
    """``user, session_start_ms, purchased, probability`` by the model saved under ``path``."""
    scored = PipelineModel.load(path).transform(sessions)
    return scored.select("user", "session_start_ms", "purchased", vector_to_array("probability")[1].alias("probability"))


def session_purchase_model(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the latest day's sessions, learned from all earlier days; none without earlier days."""
    sessions = written_once(labelled_sessions(with_sessions(read_table(spark, folder, "visits"))), "labelled-sessions")
    latest = sessions.agg(F.max("day")).first()[0]
    earlier = sessions.filter(F.col("day") < F.lit(latest))
    if not earlier.limit(1).count():
        return spark.createDataFrame([], SCORED)
    path = run_folder(spark, "purchase-model")
    learn_purchases(earlier, path)
    return score_sessions(sessions.filter(F.col("day") == latest), path)
