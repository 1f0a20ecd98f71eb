"""A quality classifier trained without hand labels.

Heuristic labellers vote good, bad or nothing on every document.  Expectation
maximisation estimates how far each can be trusted from how they agree, over
the counts of all vote patterns in the corpus.  The posterior of a document's
pattern then serves as its label for a linear scorer over hashed words, which
generalises beyond the labellers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.common import stored
from tidepool.llm.quality_rules import measurements
from tidepool.sources.tables import read_table

BUCKETS = 1 << 16
#: The scorer is fitted on at most this many documents, taken in the order of their hashed ids.
TRAINING_DOCS = 6_000
#: Documents with a better chance of being good than this are kept; under even
#: chances, since losing a good document costs more than keeping a bad one.
KEEP_ABOVE = 0.25
CACHED_WORDS = 400_000
SYMBOLS = "#*$%&|<>"

#: Votes: 2 good, 1 bad, 0 none.
GOOD, BAD, NONE = 2, 1, 0


#: A labeller calls at most this share of good documents bad, even where it is
#: the only one to object.
MOST_FALSE_ALARMS = 0.002


@dataclass(frozen=True)
class LabelModel:
    """Share of good documents, and per labeller the chance of each vote for bad and good ones."""

    good: float
    votes: np.ndarray  # labeller, truth (0 bad, 1 good), vote

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """The chance that documents with these votes (one row each) are good."""
        logs = np.log([1 - self.good, self.good]) + sum(
            np.log(self.votes[i][:, votes[:, i]]).T for i in range(votes.shape[1]))
        return 1 / (1 + np.exp(logs[:, 0] - logs[:, 1]))


def labeller_votes(m: Column) -> Column:
    """The votes of all labellers on a document's measurements."""
    def vote(bad: Column, good: Column) -> Column:
        return F.when(m["n_words"] == 0, NONE).when(bad, BAD).when(good, GOOD).otherwise(NONE)

    words, chars, lines = m["n_words"], m["word_chars"], m["lines"]
    return F.array(
        vote(100 * m["n_repeat_words"] > 50 * words, 100 * m["n_repeat_words"] < 25 * words),
        vote(100 * m["n_capitals"] > 40 * chars, 100 * m["n_capitals"] < 15 * chars),
        vote(100 * m["n_symbols"] > 10 * words, m["n_symbols"] == 0),
        vote(2 * lines["n_dup_lines"] > lines["n_lines"], lines["n_dup_lines"] == 0),
        vote((chars < 2 * words) | (chars > 15 * words), (chars > 3 * words) & (chars < 10 * words)))


def fit_label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> LabelModel:
    """Expectation maximisation over distinct vote patterns and how often each occurs.

    It starts from the belief that a document with any bad vote is likely bad.
    """
    n = patterns.shape[1]
    good = np.where((patterns == BAD).any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        weight = np.stack([counts * (1 - good), counts * good])
        votes = np.stack([[np.bincount(patterns[:, i], w, 3) + 0.1 for w in weight] for i in range(n)])
        votes /= votes.sum(axis=2, keepdims=True)
        votes[:, 1, BAD] = np.minimum(votes[:, 1, BAD], MOST_FALSE_ALARMS)
        model = LabelModel((weight[1].sum() + 1) / (counts.sum() + 2),
                           votes / votes.sum(axis=2, keepdims=True))
        good = model.posterior(patterns)
    return model


def features(text: str, cache: dict[str, int]) -> tuple[np.ndarray, int]:
    """Hashed buckets of the words of a text and of three signs, and the number of words.

    The signs count words equal to the one before, words in capitals and
    symbols.
    """
    words = text.split()
    if len(cache) > CACHED_WORDS:
        cache.clear()
    for w in set(words):
        if w not in cache:
            cache[w] = 3 + xxhash.xxh64_intdigest(w) % (BUCKETS - 3)
    signs = (sum(map(eq, words, words[1:])), sum(map(str.isupper, words)),
             sum(map(text.count, SYMBOLS)))
    return np.concatenate([np.fromiter(map(cache.__getitem__, words), np.int64, len(words)),
                           np.repeat(np.arange(3), signs)]), len(words)


def fit_scorer(texts: list[str], good: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Logistic regression on hashed word shares; the last weight is the intercept."""
    cache: dict[str, int] = {}
    rows, columns, values = [], [], []
    for i, text in enumerate(texts):
        found, n = features(text, cache)
        buckets, counts = np.unique(found, return_counts=True)
        rows.append(np.full(len(buckets), i, np.int32))
        columns.append(buckets.astype(np.int32))
        values.append((counts / max(n, 1)).astype(np.float32))
    weights, squares = np.zeros(BUCKETS + 1), np.full(BUCKETS + 1, 1e-8)
    if not texts:
        return weights
    row, column, value = map(np.concatenate, (rows, columns, values))
    for _ in range(rounds):
        score = np.bincount(row, weights[column] * value, len(texts)) + weights[-1]
        error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - good
        slope = np.append(np.bincount(column, error[row] * value, BUCKETS), error.sum()) / len(texts)
        slope[:-1] += 1e-6 * weights[:-1]
        squares += slope ** 2
        weights -= 2 * slope / np.sqrt(squares)
    return weights


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          max_docs: int = TRAINING_DOCS) -> tuple[LabelModel, np.ndarray]:
    """The label model of all documents and the scorer fitted on at most ``max_docs`` of them."""
    votes = stored(docs.select(F.col(id_col), labeller_votes(measurements(F.col(text_col))).alias("votes")),
                   "labeller-votes")
    # At most 3 ** 5 patterns, however many documents there are.
    found = votes.groupBy("votes").count().collect()
    if not found:
        return LabelModel(0.5, np.full((5, 2, 3), 1 / 3)), np.zeros(BUCKETS + 1)
    model = fit_label_model(np.array([r["votes"] for r in found]), np.array([r["count"] for r in found]))
    chosen = votes.orderBy(F.xxhash64(id_col), id_col).limit(max_docs)
    sample = (docs.select(id_col, text_col).join(F.broadcast(chosen), id_col)
              .select(F.coalesce(text_col, F.lit("")).alias("text"), "votes").toLocalIterator())
    texts, patterns = [], []
    for r in sample:
        texts.append(r["text"])
        patterns.append(r["votes"])
    good = model.posterior(np.array(patterns)) if texts else np.zeros(0)
    return model, fit_scorer(texts, good)


def scored(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """``id_col, quality`` of every row: the scorer's chance that the document is good.

    Null and empty texts have no words and get the chance of the intercept.
    """
    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache: dict[str, int] = {}
        for batch in found:
            scores = []
            for text in batch.column(1):
                buckets, n = features(text.as_py() or "", cache)
                scores.append(weights[buckets].sum() / max(n, 1) + weights[-1])
            chance = 1 / (1 + np.exp(-np.clip(np.array(scores, float), -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(chance)], names=[id_col, "quality"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(batches, f"`{id_col}` {kind}, quality double")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document of the corpus, by a scorer trained on weak labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    _, weights = train(docs)
    return scored(docs, weights).withColumn("kept", F.col("quality") > KEEP_ABOVE)
