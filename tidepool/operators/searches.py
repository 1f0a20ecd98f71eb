"""What visitors search for, and how often a search leads straight to a product.

The phrase of a search stands in its url, percent-encoded and spelt in many ways.
It is decoded and cleaned by Spark's own functions; only the Unicode normal form,
which Spark lacks, takes a pandas function, and only for urls that are searches.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.sessions import page
from tidepool.plans.prefix import DEFAULT_ROWS_PER_CHUNK, ChunkedScan
from tidepool.sources.tables import read_table

SEARCH = "/search?"
PRODUCT = "/detail"
SOON_MS = 1_800_000
ENCODED = "%[0-9A-Fa-f]{2}"


def query_text(url: Column) -> Column:
    """The still encoded text of the first ``q=`` of a search url; null if there is none."""
    pieces = F.split(F.substr(url, F.lit(len(SEARCH) + 1)), "&")
    first = F.get(F.filter(pieces, lambda piece: piece.startswith("q=")), F.lit(0))
    return F.when(url.startswith(SEARCH), F.substr(first, F.lit(3)))


def decoded(text: Column) -> Column:
    """Percent-decoded ``text``: plus signs are spaces, a lone ``%`` stays, invalid UTF-8 gives null."""
    runs = F.regexp_extract_all(text, F.lit(f"((?:{ENCODED})+)"), F.lit(1))
    valid = F.forall(runs, lambda run: F.is_valid_utf8(F.unhex(F.replace(run, F.lit("%"), F.lit(""))).cast("string")))
    return F.when(valid, F.try_url_decode(F.regexp_replace(text, f"%(?!{ENCODED[1:]})", "%25")))


def searches(visits: DataFrame) -> DataFrame:
    """The visits that are searches, with their ``phrase``: lower case, composed, single spaces."""
    @F.pandas_udf("string")
    def composed(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFC")

    found = visits.withColumn("phrase", F.lower(decoded(query_text(F.col("url"))))).where("phrase is not null")
    spaced = F.trim(F.regexp_replace(composed("phrase"), r"[\x00-\x20]+", " "))
    return found.withColumn("phrase", spaced).where("phrase <> ''")


def with_next_visit(visits: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Every visit once, with ``next``: time, seq and url of its user's next visit, null for null users."""
    visits = visits.select("seq", "user", "url", "ts_ms")
    visit = F.struct("ts_ms", "seq", "url")
    scan = ChunkedScan(visits, ["user"], ["ts_ms", "seq"], rows_per_chunk)
    inside = scan.rows.withColumn("inside", F.lead(visit).over(scan.ordered()))
    known = scan.carry(inside, [F.min(visit).alias("first")],
                       lambda by_key, earlier: [F.lead("first").over(by_key).alias("later")], from_source=True)
    return known.select("seq", "user", "url", "ts_ms", F.coalesce("inside", "later").alias("next")).unionByName(
        visits.where("user is null").dropDuplicates(["seq"]), allowMissingColumns=True)


def phrase_report(visits: DataFrame, soon_ms: int = SOON_MS) -> DataFrame:
    """``phrase, searches, searchers, product_views`` from the rows of ``with_next_visit``."""
    to_product = (F.col("next.ts_ms") - F.col("ts_ms") <= soon_ms) & (page(F.col("next.url")) == PRODUCT)
    return searches(visits).groupBy("phrase").agg(
        F.count(F.lit(1)).alias("searches"), F.count_distinct("user").alias("searchers"),
        F.count_if(to_product).alias("product_views"))


def search_phrase_report(spark: SparkSession, folder: str) -> DataFrame:
    """All phrases that visitors searched for."""
    return phrase_report(with_next_visit(read_table(spark, folder, "visits")))
