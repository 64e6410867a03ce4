"""Jobs over a folder of tables: each applies one operator to the whole ``documents`` table.

Every job takes (spark, folder) and returns a DataFrame. Vocabulary files come from the folder that the environment
variable TOKENIZER_DIR names, on every machine.
"""

from __future__ import annotations

import os
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (byte_bpe, language, language_model, licenses, near_duplicates, packing, quality_rules,
                          ranked_search, text_quality)
from tidemark.llm import exact_duplicates as exact
from tidemark.llm import token_counts as counting
from tidemark.llm.samples import fold
from tidemark.sources.tables import read_table

CONTEXT_TOKENS = 2048


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the lower-case word vocabulary, and which exceed the context."""
    docs = read_table(spark, folder, "documents")
    return counting.token_counts(docs, vocabulary("word_bpe_49k.json"), CONTEXT_TOKENS)


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded with the byte-level vocabulary and decoded again, as digests."""
    return byte_bpe.round_trip(read_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.tiktoken"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of the context's size."""
    return packing.pack_documents(read_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"),
                                  CONTEXT_TOKENS)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the row that stays for its text."""
    return exact.exact_duplicates(read_table(spark, folder, "documents"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licenses.scan(read_table(spark, folder, "documents"))


def rated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and the verdict of the voting rules for every document."""
    return quality_rules.rate(read_table(spark, folder, "documents"))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; two of three folds are for learning, the third is held out."""
    docs = read_table(spark, folder, "documents")
    held_out = fold(3) == 1
    model = language.fit(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language.predictor(model)(F.col("text")).alias("found"))
            .select("doc_id", "held_out", "found.*"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of good quality for every document; one fold of five is held out from learning."""
    docs, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    held_out = fold(5) == 0
    model = text_quality.fit(text_quality.labelled(docs, labels).where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), text_quality.scorer(model)(F.col("text"))["score"].alias("score"))
            .withColumn("predicted", (F.col("score") >= text_quality.GOOD_FROM).cast("int")))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; one fold of five is held out from training."""
    def in_training(doc_id: int | None) -> bool:
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 != 1

    scores = language_model.score_texts(read_table(spark, folder, "documents"), in_training)
    return scores.select("doc_id", (fold(5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near duplicates that it belongs to."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that best match each benchmark item."""
    docs, items = (read_table(spark, folder, t) for t in ("documents", "benchmark"))
    return ranked_search.search(docs, items, k=20)
