"""The corpus pipeline end to end on a sample folder."""

import os

import corpus_pipeline


def test_every_stage_keeps_the_columns_and_only_removes(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    columns, kept = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, odd_dir), "test-stage")
        assert docs.columns == columns, name
        assert 0 < docs.count() <= kept
        kept = docs.count()
    last = corpus_pipeline.mixture(spark, docs, odd_dir)
    assert last.where("taken < 1 or taken > 2 * size").count() == 0 and last.count() > 0
