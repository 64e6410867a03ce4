"""From raw documents to packed training sequences.

The stages run in order; each takes what its predecessor kept. All but the last return the columns of ``documents``.
``run`` writes what a stage returns as Parquet in the shared work folder and reads it again for the next one, so a
lost executor costs at most a part of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import language, text_quality
from tidemark.llm.exact_duplicates import without_exact_duplicates
from tidemark.llm.near_duplicates import without_near_duplicates
from tidemark.llm.packing import pack_documents
from tidemark.session import work_dir
from tidemark.sources.tables import read_table

SEQUENCE_TOKENS = 2048


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the compression classifier, learned from ``labels``, finds bad."""
    model = text_quality.fit(text_quality.labelled(docs, read_table(spark, sf_dir, "labels")))
    return docs.where(text_quality.scorer(model)(F.col("text"))["score"] >= text_quality.GOOD_FROM)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters or far from every language that ``lang`` teaches."""
    return docs.where(~language.predictor(language.fit(docs))(F.col("text"))["rejected"])


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each text."""
    return without_exact_duplicates(docs)


def dissimilar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group of near duplicates."""
    return without_near_duplicates(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places every document in training sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), SEQUENCE_TOKENS)


STAGES = [
    ("quality", good_quality),
    ("language", known_language),
    ("exact_duplicates", distinct_texts),
    ("near_duplicates", dissimilar_texts),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder; the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, f"pipeline_{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
