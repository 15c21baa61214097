"""Corpus preparation: documents in, packed training sequences out.

The stages run in order over all that the one before kept. Each result is
written as Parquet and read back, so a lost executor never costs an earlier
stage. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm import credentials, lines, packing, simhash, toxicity
from tradelens.llm.common import read, staged


def _recounted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, where there is one, true to the changed texts."""
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score under 0.5, by a model of the stored labels. Rows without text or id are scored like others."""
    score = toxicity.scorer(docs, read(spark, sf_dir, "labels"))
    return docs.where(score("text") < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that have an earlier copy. Those of which no word is left go; null and empty texts stay."""
    return _recounted(lines.without_repeated_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least id of each near-duplicate group, one row of it. Texts without words are one group; rows without id come last."""
    return simhash.without_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of every credential found."""
    return _recounted(credentials.masked(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of at most 2048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents and return the last one's result."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
