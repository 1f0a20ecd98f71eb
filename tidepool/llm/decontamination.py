"""Finding benchmark text in a corpus with a positional inverted index.

The index holds one posting (term, document, position) for every corpus word
that also occurs in the benchmark; no other word can be part of a match.  A
phrase is looked up from its rarest term: that term's postings, shifted back by
its offset in the phrase, give the candidate starts, the next rarest term's
shifted postings thin them out, and the remaining terms must all be present at
their own offsets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.common import stored, with_size_checked_broadcast, words_of
from tidepool.sources.tables import read_table

#: Everything in ASCII that is neither a letter nor a digit separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: A vocabulary or phrase table of more rows than this is joined by a shuffle.
BROADCAST_ROWS = 200_000


@dataclass(frozen=True)
class Index:
    """Postings of the benchmark's terms, and those terms with their corpus counts."""

    postings: DataFrame  # term_id, doc_id, pos
    terms: DataFrame     # term, term_id, n


def _lowered(word: Column) -> Column:
    """A-Z in lower case; ``lower`` alone would also change letters outside ASCII."""
    return (F.when(F.octet_length(word) == F.length(word), F.lower(word))
            .otherwise(F.translate(word, UPPER, LOWER)))


def phrase_words(text: Column) -> Column:
    """The words of a text in lower case, as the index sees them."""
    return F.transform(words_of(text, SEPARATORS), _lowered)


def build_index(docs: DataFrame, vocabulary: DataFrame, id_col: str = "doc_id",
                text_col: str = "text") -> Index:
    """Index every occurrence of the terms of ``vocabulary`` (column ``term``) in ``docs``.

    Null and empty texts have no postings.  Documents without an id are not
    indexed; rows that share an id count as one document.
    """
    terms = stored(vocabulary.select("term").distinct().select(
        "term", F.xxhash64("term").alias("term_id")), "phrase-terms")
    words = docs.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("doc_id"),
        F.posexplode(words_of(F.col(text_col), SEPARATORS)).alias("pos", "word"))
    postings = stored(
        words.select("doc_id", "pos", _lowered(F.col("word")).alias("term"))
        .join(with_size_checked_broadcast(terms, BROADCAST_ROWS), "term")
        .select("term_id", "doc_id", "pos"), "postings")
    counts = postings.groupBy("term_id").agg(F.count(F.lit(1)).alias("n"))
    return Index(postings, stored(terms.join(counts, "term_id"), "term-counts"))


def phrases_of(items: DataFrame, length: int, id_col: str = "item_id",
               text_col: str = "text") -> DataFrame:
    """Every window of ``length`` words of every item: ``item_id, phrase_id, terms``.

    An item of fewer words, but not none, is one phrase.  Equal phrases share
    an id.
    """
    words = items.select(F.col(id_col).alias("item_id"),
                         phrase_words(F.col(text_col)).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1)))
    return (words.filter(F.size("words") > 0)
            .select("item_id", "words", F.explode(starts).alias("s"))
            .select("item_id", F.slice("words", F.col("s"), length).alias("terms"))
            .select("item_id", F.xxhash64("terms", F.size("terms")).alias("phrase_id"), "terms")
            .distinct())


def exact_matches(index: Index, phrases: DataFrame) -> DataFrame:
    """Every place where a phrase (``phrase_id, terms``) stands in the corpus.

    Returns ``phrase_id, doc_id, start, length``.  Phrases with a term that the
    corpus lacks are dropped at once.
    """
    ranked = (phrases.select("phrase_id", F.size("terms").alias("length"),
                             F.posexplode("terms").alias("offset", "term"))
              .dropDuplicates(["phrase_id", "offset"]).join(index.terms, "term")
              .groupBy("phrase_id", "length")
              .agg(F.sort_array(F.collect_list(F.struct("n", "offset", "term_id"))).alias("by_n"))
              .filter(F.size("by_n") == F.col("length")))
    ranked = stored(ranked, "ranked-phrases")
    first, second = F.col("by_n")[0], F.get("by_n", F.lit(1))
    hits = (index.postings.join(
        with_size_checked_broadcast(ranked, BROADCAST_ROWS).withColumn("term_id", first["term_id"]),
        "term_id").select("phrase_id", "length", "by_n", "doc_id",
                          (F.col("pos") - first["offset"]).alias("start"))
        .filter("start >= 0").distinct())
    hits = stored(hits, "phrase-starts")

    def at(position, term):
        return [F.col("p.doc_id") == F.col("h.doc_id"), F.col("p.pos") == position,
                F.col("p.term_id") == term]

    seconds = ranked.filter("length > 1").select(second["term_id"].alias("term_id")).distinct()
    p = index.postings.join(with_size_checked_broadcast(seconds, BROADCAST_ROWS), "term_id",
                            "left_semi").alias("p")
    h = hits.filter("length > 1").alias("h")
    twice = stored(h.join(p, at(F.col("h.start") + second["offset"], second["term_id"]),
                          "left_semi"), "phrase-starts")

    rest = (twice.filter("length > 2")
            .select("phrase_id", "doc_id", "start", "length",
                    F.explode(F.slice("by_n", 3, F.col("length") - 2)).alias("t")))
    docs = stored(twice.select("doc_id").distinct(), "phrase-docs")
    p = index.postings.join(with_size_checked_broadcast(docs, BROADCAST_ROWS), "doc_id",
                            "left_semi").alias("p")
    whole = (rest.alias("h").join(p, at(F.col("h.start") + F.col("h.t.offset"),
                                        F.col("h.t.term_id")), "left_semi")
             .groupBy("phrase_id", "doc_id", "start", "length")
             .agg(F.count(F.lit(1)).alias("n")).filter("n = length - 2").drop("n"))
    short = lambda df, n: df.filter(F.col("length") == n).select(
        "phrase_id", "doc_id", "start", "length")
    return whole.unionByName(short(hits, 1)).unionByName(short(twice, 2))


def proximity_matches(index: Index, pairs: DataFrame, distance: int) -> DataFrame:
    """Places where two terms stand within ``distance`` words of each other.

    ``pairs`` has ``left`` and ``right``.  Each posting of the left term meets
    the postings of the right term in its own and the neighbouring blocks of
    ``distance`` positions, so long documents are not paired with themselves.
    Returns ``left, right, doc_id, left_pos, right_pos``.
    """
    width = max(distance, 1)
    ids = index.terms.select("term", "term_id")
    named = (pairs.select("left", "right").distinct()
             .join(ids.toDF("left", "left_id"), "left").join(ids.toDF("right", "right_id"), "right"))
    lefts = (named.join(index.postings.withColumnRenamed("pos", "left_pos"),
                        F.col("term_id") == F.col("left_id"))
             .withColumn("block", F.explode(F.array(*(
                 F.floor(F.col("left_pos") / width) + d for d in (-1, 0, 1))))))
    rights = index.postings.select(F.col("term_id").alias("right_id"), "doc_id",
                                   F.col("pos").alias("right_pos"),
                                   F.floor(F.col("pos") / width).alias("block"))
    return (lefts.join(rights, ["right_id", "doc_id", "block"])
            .filter((F.abs(F.col("left_pos") - F.col("right_pos")) <= distance)
                    & (F.col("left_pos") != F.col("right_pos")))
            .select("left", "right", "doc_id", "left_pos", "right_pos"))


def contamination(docs: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """Per document with a hit: ``doc_id, n_hit`` words inside matches, ``items`` matched.

    ``items`` holds the ids of the benchmark items, as sorted strings.
    """
    phrases = stored(phrases_of(items, length), "phrases")
    index = build_index(docs, phrases.select(F.explode("terms").alias("term")))
    found = stored(exact_matches(index, phrases.select("phrase_id", "terms")), "phrase-matches")
    words = (found.select("doc_id", F.explode(F.sequence(
        F.col("start"), F.col("start") + F.col("length") - 1)).alias("pos"))
        .distinct().groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_hit")))
    matched = (found.select("doc_id", "phrase_id").distinct()
               .join(phrases.select("phrase_id", "item_id"), "phrase_id")
               .groupBy("doc_id")
               .agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    return words.join(matched, "doc_id")


def without_contaminated(docs: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """The documents that contain no phrase of a benchmark item."""
    return docs.join(contamination(docs, items, length).select("doc_id"), "doc_id", "left_anti"
                     ).select(docs.columns)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark hits of every document of the corpus."""
    docs = read_table(spark, folder, "documents")
    hits = contamination(docs, read_table(spark, folder, "benchmark"))
    counted = docs.select("doc_id", F.size(words_of(F.col("text"), SEPARATORS))
                          .cast("long").alias("n_words"))
    none = F.array().cast("array<string>")
    return counted.join(hits, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(F.coalesce("items", none)).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.coalesce("items", none), ","), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"))
