"""The corpus pipeline on a small table: what each stage takes out, and what comes out."""

from __future__ import annotations

import corpus_pipeline
from factorlake.llm import byte_pieces, queries
from tests.llm.test_corpus import vocabulary, words


def test_each_stage_works_on_what_the_one_before_kept(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").cache()
    texts, ids = {row.doc_id: row.text for row in docs.collect()}, {}
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, small_dir).checkpoint(eager=True)
        assert kept.columns == docs.columns
        ids[name] = [row.doc_id for row in kept.select("doc_id").collect()]
    assert set(texts) > set(ids["quality"]) >= set(ids["toxicity"]) >= set(ids["near_duplicates"]) >= set(ids["mixing"]) != set()
    assert len(ids["near_duplicates"]) == len(set(ids["near_duplicates"]))
    assert all(len(words(texts[i])) >= 50 for i in ids["quality"])

    tokens = byte_pieces.read_ranks(vocabulary("byte_bpe_50k.tiktoken"))
    rows = corpus_pipeline.run(spark, small_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(ids["mixing"])
    for row in rows:
        assert row.exact and row.n_tokens == len(row.ids)
        assert b"".join(tokens[i] for i in row.ids).decode() == texts[row.doc_id]


def test_stages_take_empty_tables_and_odd_rows(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    for table in (docs.limit(0), docs):
        for _, stage in corpus_pipeline.STAGES:
            table = stage(spark, table, odd_dir).checkpoint(eager=True)
        assert "ids" in table.columns


def test_held_out_rows_are_marked(spark, small_dir):
    import zlib
    for query, folds, out in ((queries.language_model_scores, 5, 1), (queries.document_toxicity, 4, 2)):
        rows = query(spark, small_dir).collect()
        assert rows and all(row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == out) for row in rows)
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
