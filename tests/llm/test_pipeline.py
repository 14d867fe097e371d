"""The stages of the corpus pipeline on small given tables."""

import os

import corpus_pipeline
import pytest


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_stages_only_remove_documents_and_keep_columns(spark, folder, request):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    path = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{path}/documents.parquet")
    ids, columns = {r[0] for r in docs.select("doc_id").collect()}, docs.columns
    got = corpus_pipeline.run(spark, path)
    assert got.columns == [*columns, "ids", "n_tokens", "decoded"]
    kept = [r[0] for r in got.select("doc_id").collect()]
    assert set(kept) <= ids and len(ids) * 0.4 < len(kept) == len(set(kept))


def test_stages_pass_columns_with_clashing_names_on(spark, tiny):
    # made-up columns that have the names of intermediate ones, or need quotes
    docs = spark.read.parquet(f"{tiny}/documents.parquet").selectExpr(
        "*", "doc_id AS _id", "1 AS _hash", "'x' AS `source-url`", "named_struct('a b', 2, 'c.d', 3) AS `document`", "'y' AS text_hash", "0 AS words", "1.5 AS `a.b`")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tiny)
        assert kept.columns == docs.columns
        assert kept.count() > 100
