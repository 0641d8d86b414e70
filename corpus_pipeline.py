"""Prepares a corpus for training: from raw documents to token ids.

Each stage takes the documents that the one before it kept and returns a table that is
written before the next stage reads it. So a lost executor or a failed stage costs the
work of one stage, and every stage's result can be looked at.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from epitally.llm import decontamination, near_duplicates, secret_scan, sentence_pieces, toxicity
from epitally.workspace import fresh_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that a classifier, trained on the labelled ones among them, finds toxic."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.remove_toxic(docs, model)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of every group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that consist of benchmark passages to a twentieth or more."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets by a mark; every document stays."""
    return secret_scan.redact_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turns texts into ids of a SentencePiece vocabulary."""
    pieces = sentence_pieces.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], sentence_pieces.MODEL))
    return sentence_pieces.encode_pieces(docs, pieces)


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop near-duplicates", drop_copies),
    ("drop contaminated documents", drop_contaminated),
    ("redact secrets", redact),
    ("encode as pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table and returns the encoded corpus."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        out = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
