"""From raw documents to token ids: the stages of preparing a training corpus.

Each stage takes (spark, docs, folder) and returns a DataFrame; its result is written and read
again as the next stage's documents. All but the last keep the columns of ``documents``.
``folder`` holds the other tables that a stage needs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stargauge.llm import jaccard_join, mixing, quality, secrets, tokenization
from stargauge.llm.storage import saved, table


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.keep_good(docs, table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave one document of each group that shares four fifths of its five-word shingles."""
    return jaccard_join.drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in texts by a marker."""
    return secrets.redact_secrets(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Thin out domains that would exceed their share of the training tokens."""
    return mixing.mix_documents(docs, mixing.label_domains(table(spark, folder, "labels")), mixing.TARGETS, at_most=("toxic", "poor"))


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, as little-endian 32-bit numbers, and how many there are."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return tokenization.encode_documents(docs, path).selectExpr("doc_id", "cast(length(ids) / 4 as long) as n_tokens", "ids")


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", remove_secrets),
    ("mixing", mix_domains),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name)
    return docs
