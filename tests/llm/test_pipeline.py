"""The corpus pipeline on the smallest tables."""

import corpus_pipeline


def test_stages_keep_the_columns_and_most_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    batches = corpus_pipeline.run(spark, sf0001)
    ids = {r.doc_id for r in batches.select("doc_id").distinct().collect()}
    assert 0.7 * docs.count() < len(ids) < docs.count()
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, sf0001)
        assert kept.columns == docs.columns
