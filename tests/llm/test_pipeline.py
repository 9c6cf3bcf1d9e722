"""The stages of the corpus pipeline, one after another."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_the_columns_and_pack_the_rest(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        for name, stage in corpus_pipeline.STAGES[:-1]:
            result = stage(spark, docs, folder)
            assert result.columns == docs.columns, name
            assert 0 < result.count(), name
        assert corpus_pipeline.pack(spark, docs, folder).count() >= docs.count()


def test_copies_leave_and_other_documents_stay(spark, small_dir):
    words = [" ".join(f"word{i * j}" for i in range(80)) for j in range(1, 4)]
    texts = [*words, words[1], "", None]
    docs = spark.createDataFrame([(i, text, 5) for i, text in enumerate(texts)], "doc_id long, text string, n_chars long")
    kept = corpus_pipeline.drop_repeated_passages(spark, docs, small_dir)
    assert sorted(row["doc_id"] for row in kept.collect()) == [0, 1, 2, 4, 5]
