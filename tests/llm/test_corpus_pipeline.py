"""All stages on made-up documents with missing ids and column names that stages also use."""

import os
import random

import pytest

import corpus_pipeline


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder of tokenizer files")
def test_stages_keep_columns_and_documents_without_id(spark, tmp_path):
    rng = random.Random(3)
    words = [f"word{i}" for i in range(3000)]
    texts = [" ".join(rng.choices(words, k=80)) + "." for _ in range(60)]
    rows = [(None if i % 10 == 0 else i, text, i, -0.5, f"l{i}", [i]) for i, text in enumerate(texts)]
    rows += [(None, texts[10], 10, -0.5, "l10", [10]), (700, texts[5], 5, -0.5, "l5", [5]), (701, None, 701, -0.5, "l701", [701])]
    schema = "doc_id long, text string, n_words long, score double, lines string, pairs array<int>"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(1, 40)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "n_words", "score", "lines", "pairs"]
        kept = docs.collect()
        assert all((r.score, r.lines, r.pairs) == (-0.5, f"l{r.n_words}", [r.n_words]) for r in kept), name
        assert {r.text for r in kept} == set(texts), name
    assert len(kept) == 60 and sum(r.doc_id is None for r in kept) == 6
    assert corpus_pipeline.run(spark, str(tmp_path)).count() >= 60
