"""Stages of the corpus pipeline on small rows with odd ones among them."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id long, text string, hex string, secrets int, n_chars long"


def test_masking_keeps_rows_and_columns(spark):
    # A made-up password, for the test only.
    rows = [(1, "password: 'abcdefghijklmnop' x", "own", 3, 30), (2, None, None, None, None), (2, "", "own", 1, 0), (None, "plain", "own", 1, 5)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = corpus_pipeline.mask_secrets(spark, docs, "")
    assert found.columns == docs.columns
    masked = "[secret]' x"
    want = [(1, masked, "own", 3, len(masked)), *rows[1:]]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)
    assert corpus_pipeline.mask_secrets(spark, spark.createDataFrame([], SCHEMA), "").count() == 0
