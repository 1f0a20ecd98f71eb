"""The corpus pipeline as a whole: what each stage promises holds for what comes out."""

import corpus_pipeline
from tidepool.llm import decontamination, quality_rules, simhash
from tidepool.sources.tables import read_table


def ids(docs):
    return {r.doc_id for r in docs.select("doc_id").collect()}


def test_stages_take_effect(spark, small):
    docs = read_table(spark, small, "documents")
    result = corpus_pipeline.run(spark, small).selectExpr("doc_id", "decoded AS text")
    kept = ids(result)
    assert 0 < len(kept) == result.count() < docs.count()
    assert kept <= ids(quality_rules.keep_passing(docs))
    # What is left holds neither near duplicates nor benchmark passages any more.
    assert ids(simhash.one_per_group(result)) == kept
    assert ids(decontamination.without_contaminated(result, read_table(spark, small, "benchmark"))) == kept
