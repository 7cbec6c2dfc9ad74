"""Corpus queries over a folder of tables, with production parameters.

Each function takes (spark, data_dir), applies one operator of this package to
a whole table and returns a row for each of its rows. Tokenizer files come from
the folder that the environment variable TOKENIZER_DIR names, unless one is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake.llm import (byte_pieces, centroid_clusters, mixing, ngram_scores, quality, repeated_passages, simhash, token_alignment, token_files, toxicity,
                            url_rules, vector_topk, warc)
from factorlake.sources.tables import table_path

#: Which urls are blocked, by host with subdomains and beginning of the path.
URL_RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"))

TOXIC_FROM = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def fold(number: Column, folds: int) -> Column:
    """Deals ids out to folds by the CRC-32 of their decimal digits."""
    return F.crc32(number.cast("string")) % folds


def token_file_ids(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of all documents, written to token files and read back: where
    each document's ids start, how many there are and their checksum."""
    files = token_files.write_token_files(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizer_dir), end_id=2)
    return token_files.read_token_files(files).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a model of four fifths of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 5) == 1
    model = ngram_scores.learn(docs.where(~held_out).select("text"), order=3)
    return (docs.select("doc_id", held_out.alias("held_out"), ngram_scores.score_column(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", "found.n_tokens", "found.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "found.base_score", "found.score"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as a record of the archives that hold them."""
    archives = warc.write_archives(_table(spark, data_dir, "pages"))
    return warc.read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def byte_piece_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Checksums of every document's token ids and of what they decode to."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    coded = byte_pieces.encode_decode(docs, tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint and the near-duplicate class of every document."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle=3, radius=3)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    return mixing.Mix(_table(spark, data_dir, "documents"), weights=(1, 2, 3), cap=3).taken()


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "labels").where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document's form, and whether it is kept."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    ratios = quality.log_ratios(docs, trusted_documents(spark, data_dir))
    return quality.judged(docs, ratios).select("doc_id", "quality.n_words", "quality.word_chars", "quality.n_symbols", "quality.n_dup_lines",
                                               "quality.n_repeat_words", "quality.base_failed", "quality.kept", "quality.score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = _table(spark, data_dir, "embeddings")
    return vector_topk.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def toxicity_model(spark: SparkSession, data_dir: str, docs: DataFrame) -> toxicity.Model:
    """A model of the labels in `data_dir`, without those of the held-out fold."""
    return toxicity.fit(docs, _table(spark, data_dir, "labels").where(fold(F.col("doc_id"), 4) != 2).select("doc_id", "toxic"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, and whether it counts as such."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    scored = docs.select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"),
                         toxicity.toxicity_column(F.col("text"), toxicity_model(spark, data_dir, docs)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def judged_urls(pages: DataFrame, redirects: DataFrame) -> DataFrame:
    """Every page's url by the rules in `URL_RULES`, with the decisions that
    its aliases by redirect or canonical link pass on."""
    links = url_rules.canonical_links(pages).unionByName(redirects.select("from_url", "to_url"))
    return url_rules.judge_urls(pages.select("page_id", "url"), URL_RULES, links).select("page_id", "host", "path", "rule", "verdict")


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every vector after ten rounds with eight centroids."""
    vectors = _table(spark, data_dir, "embeddings")
    return centroid_clusters.clustered(vectors, clusters=8, rounds=10, width=64, seed=3).drop("centroid")


def token_correspondence(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document."""
    files = (tokenizer_file(name, tokenizer_dir) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    found = token_alignment.aligned(_table(spark, data_dir, "documents"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"), "n_shared")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return repeated_passages.cleaned(docs, width=13).select("doc_id", "cleaned.n_words", "cleaned.n_removed",
                                                            F.sha2(F.col("cleaned.kept").cast("binary"), 256).alias("kept_sha256"))
