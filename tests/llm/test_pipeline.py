"""The corpus pipeline keeps clean documents and applies each stage's decisions."""

import os

import corpus_pipeline


def test_stages(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables)
        assert docs.columns == corpus_pipeline.COLUMNS, name
        assert docs.count() > 100, name
        docs = docs.checkpoint()
    tokens = corpus_pipeline.tokens(spark, docs, tables)
    assert tokens.where("size(token_ids) = 0").count() == 0 and tokens.count() == docs.count()


def test_stages_define_odd_documents(spark, small):
    """Made-up rows: nulls, empty and repeated texts, documents that share a text, and an empty table."""
    words = " ".join(f"word{k}" for k in range(60))
    rows = [(1, words, "en", "a", 1), (2, words, None, None, 2), (2, words, None, None, 2), (3, None, "en", "a", None), (4, "", "en", "a", 0), (None, "other text", None, "b", 9), (5, "12 34", "en", "a", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    want = {"language": [None, 1, 2, 2], "near_duplicates": [None, 1], "repeated_passages": [None, 1]}
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), small).count() == 0
        docs = spark.createDataFrame(stage(spark, docs, small).collect() or [], stage(spark, docs, small).schema)
        if name in want:
            assert sorted((r.doc_id for r in docs.collect()), key=lambda i: i or 0) == want[name]
    assert {r.text for r in docs.collect()} <= {words, "other text"}


def test_texts_are_cut_once(spark, small):
    """A second run of the cut, for the filter on its counts, would keep one more Python worker per task."""
    docs = spark.read.parquet(os.path.join(small, "documents.parquet"))
    plan = corpus_pipeline.repeated_passages(spark, docs, small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_cut_documents_keep_their_columns(spark, small):
    """Made-up rows: equal ids and texts under other languages and sources."""
    words = " ".join(f"word{k}" for k in range(30))
    rows = [(1, words, "en", "a", 1), (1, words, "de", None, 1), (None, "other text", None, "b", 1), (2, "new " + words, "fr", "c", 1), (3, words, "en", "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    got = corpus_pipeline.repeated_passages(spark, docs, small).collect()
    want = [(1, words, "en", "a", len(words)), (1, words, "de", None, len(words)), (None, "other text", None, "b", 10), (2, "new ", "fr", "c", 4)]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
