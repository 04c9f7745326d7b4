"""Stages of the corpus pipeline on small made-up documents."""

from pyspark.sql import functions as F

from corpus_pipeline import known_language


def test_documents_stay_when_no_language_is_known(spark, odd_documents):
    unlabelled = odd_documents.withColumn("lang", F.lit(None).cast("string"))
    kept = known_language(spark, unlabelled, "").collect()
    assert sorted(r.doc_id for r in kept) == [4, 5, 6, 7, 8, 10, 11, 12, 13, 13]
    assert {r.lang for r in kept} == {None}
    labelled = known_language(spark, odd_documents, "").collect()
    assert sorted(r.doc_id for r in labelled) == sorted(r.doc_id for r in kept)
    assert {r.lang for r in labelled} == {"en"}
