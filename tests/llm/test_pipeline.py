"""The stages from raw documents to shards, on a small corpus with copies, leaks and rows without any language."""

import numpy as np

import corpus_pipeline


def test_without_any_language_all_documents_stay(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, None)], "doc_id long, text string, lang string")
    assert corpus_pipeline.identify_language(spark, docs, "").count() == 2
