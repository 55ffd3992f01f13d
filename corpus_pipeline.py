"""Turns raw documents into tokens for language-model training, stage by stage.

Each stage takes the documents that the previous one kept, as written to storage, and its
decisions take effect: toxic documents, copies, near copies and documents that hold benchmark
items leave the corpus; what remains is encoded.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm import bpe, decontaminate, exact, near, toxicity
from txrisk.llm.common import read, stored


def reject_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps documents that are more likely clean than toxic."""
    labels = read(spark, tables_dir, "labels").where(~toxicity.held_out())
    model = toxicity.fit_on_tables(docs, labels)
    return toxicity.score_toxicity(docs, model).where("score < 0.5").select(docs.columns)


def remove_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of identical texts."""
    return exact.drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near.drop_near_duplicates(docs)


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return decontaminate.drop_contaminated(docs, read(spark, tables_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, with digests of the ids and of the text decoded from them."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.with_digests(bpe.encode_documents(docs, vocabulary)).select(
        "doc_id", "lang", "source", "token_ids", "n_tokens", "ids_sha256", "decoded_sha256"
    )


STAGES = [
    ("toxicity", reject_toxic),
    ("exact_copies", remove_copies),
    ("near_copies", remove_near_copies),
    ("benchmark_items", remove_benchmark_items),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns the encoded corpus."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
