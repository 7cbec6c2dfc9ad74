"""From raw documents to token ids for training a language model.

Documents pass five stages: those of low quality go, toxic ones go, of each
group of near-duplicates one stays, the sources are mixed to their target
weights, and the mix is encoded. Each stage is written as Parquet in the shared
folder of the cluster and read back by the next one, so a run survives lost
executors.

Each stage is a function of (spark, docs, data_dir) that keeps the columns of
`docs`; the last one returns the token ids. `data_dir` holds the labels that
the first two stages learn from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake.llm import byte_pieces, mixing, quality, simhash, toxicity
from factorlake.llm.queries import TOXIC_FROM, tokenizer_file, toxicity_model, trusted_documents
from factorlake.llm.storage import stored
from factorlake.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    ratios = quality.log_ratios(docs, trusted_documents(spark, data_dir))
    return quality.judged(docs, ratios, into="__quality").where("__quality.kept").drop("__quality")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that are likely toxic. The model learns from all labelled
    documents in `data_dir`, also from those that are no longer in `docs`."""
    labelled = spark.read.parquet(table_path(data_dir, "documents"))
    score = toxicity.toxicity_column(F.col("text"), toxicity_model(spark, data_dir, labelled))
    return docs.where(score < TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return simhash.one_of_each(docs, shingle=3, radius=3)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats and drops documents so that sources get their target weights."""
    return mixing.mixed_documents(docs, weights=(1, 2, 3), cap=3)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    coded = byte_pieces.encode_decode(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
    return coded.select("doc_id", "lang", "source", "ids", F.size("ids").cast("long").alias("n_tokens"),
                        (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("exact"))


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token ids of the documents in `data_dir` that all stages keep."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
