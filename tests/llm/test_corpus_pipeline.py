"""The corpus pipeline on the smallest tables: stages keep the columns, and their decisions take effect."""

import os

import corpus_pipeline
from tickforge.sources.tables import read_table


def test_stages_narrow_the_documents(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    docs = read_table(spark, base, "documents")
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, base)
        assert result.columns == docs.columns
        assert result.limit(5).count() <= 5 and 0 < result.count() <= before
    assert corpus_pipeline.run(spark, base).count() < before


def test_an_empty_table_stays_empty(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    empty = read_table(spark, base, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, base).count() == 0


def test_near_copies_go_whatever_their_ids(spark):
    words = lambda first: " ".join(f"w{k}" for k in range(first, first + 60))
    rows = [(1, words(0)), (2, words(0)), (2, words(100)), (2, words(100)), (None, words(200)), (None, words(300)), (None, words(0)), (3, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.one_of_each_group(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == sorted([(1, words(0)), (2, words(100)), (0, words(200)), (0, words(300)), (3, "")])
