"""The corpus pipeline on odd rows."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from aerolens.llm.tables import stored


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_stages_keep_their_columns(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stored(stage(spark, docs, odd), "test")
        assert docs.columns == columns, name
        assert 0 < docs.count() < before or name == "repeated spans"
        before = docs.count()
    mixed = stored(corpus_pipeline.mix_to_weights(spark, docs, odd), "test")
    assert mixed.columns == columns
    pieces = corpus_pipeline.pack_sequences(spark, mixed, odd)
    assert pieces.where("piece = 0").count() == mixed.count()


def test_stages_take_an_empty_table(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, odd)
        assert docs.count() == 0


def test_repeated_rows_do_not_multiply(spark, documents):
    texts = [" ".join(f"t{k}w{i}" for i in range(40)) for k in range(4)]
    docs = documents(texts).withColumn("source", F.lit("one"))
    docs = docs.union(docs.where("doc_id = 1"))
    ids = lambda rows: sorted(r.doc_id for r in rows.select("doc_id").collect())
    assert ids(corpus_pipeline.drop_near_duplicates(spark, docs, "")) == [0, 1, 2, 3]
    for stage in (corpus_pipeline.cut_repeated_spans, corpus_pipeline.mix_to_weights):
        assert ids(stage(spark, docs, "")) == [0, 1, 1, 2, 3]
