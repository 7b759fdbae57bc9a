"""The corpus pipeline end to end on the small tables."""

import corpus_pipeline


def test_stages_keep_columns_and_pack(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, odd)
        assert out.columns == docs.columns, name
    packed = corpus_pipeline.run(spark, odd)
    assert packed.count() > 0 and "ids" in packed.columns
