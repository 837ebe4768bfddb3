"""The corpus pipeline on a small copy of the tables with missing and repeated values."""

import os

import corpus_pipeline


def test_stages_keep_columns_and_pack_what_is_left(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet"))
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, ""), "test-stage")
        assert docs.columns == columns
        assert 0.8 * before < docs.count() <= before
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert packed.select("doc_id").distinct().count() == docs.count()
