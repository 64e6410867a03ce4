"""What each stage of the corpus pipeline, and the learned predictions, do with odd rows."""

import os
import random
import zlib

import pytest

import corpus_pipeline
from tidemark.llm import jobs, language
from tidemark.llm.exact_duplicates import without_exact_duplicates
from tidemark.llm.near_duplicates import near_duplicates
from tidemark.sources.tables import read_table


@pytest.fixture(scope="module")
def docs(spark, odd):
    return read_table(spark, odd, "documents")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_filtering_stages_return_whole_documents(spark, docs, odd):
    every = set(_rows(docs))
    for stage in (corpus_pipeline.good_quality, corpus_pipeline.known_language, corpus_pipeline.distinct_texts):
        kept = stage(spark, docs, odd)
        assert kept.columns == docs.columns
        assert set(_rows(kept)) <= every
        assert stage(spark, docs.limit(0), odd).count() == 0


def test_one_document_of_each_text_stays(spark, docs, odd):
    smallest = {}
    for row in docs.collect():
        text = " ".join(part for part in _white_space_split(row.text or ""))
        smallest[text] = min(smallest.get(text, float("inf")), float("inf") if row.doc_id is None else row.doc_id)
    kept = corpus_pipeline.distinct_texts(spark, docs, odd).collect()
    assert len(kept) == len(smallest)
    for row in kept:
        text = " ".join(_white_space_split(row.text or ""))
        assert smallest[text] == (float("inf") if row.doc_id is None else row.doc_id)


def _white_space_split(text):
    for other in "\t\n\v\f\r":
        text = text.replace(other, " ")
    parts = text.split(" ")
    # Runs of spaces inside count once; one at either end stays.
    return [p for k, p in enumerate(parts) if p or k in (0, len(parts) - 1)]


def test_copies_without_an_id_leave_one_row(spark):
    rows = [(None, "same")] * 20 + [(7, "other")] * 20 + [(None, "other"), (3, "other"), (None, None), (None, "")]
    kept = without_exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    assert sorted(((r.doc_id, r.text or "") for r in kept), key=repr) == [(3, "other"), (None, ""), (None, "same")]


def test_a_large_partition_keeps_one_row_of_each_text(spark):
    # More rows in one partition than Spark hands to Python at once.
    rows = spark.range(0, 25_000, 1, 1).selectExpr("id AS doc_id", "CAST(id % 20000 AS string) AS text")
    kept = without_exact_duplicates(rows)
    assert kept.count() == 20_000 and kept.where("doc_id >= 20000").count() == 0


def test_no_two_similar_documents_stay(spark, docs, odd):
    kept = corpus_pipeline.dissimilar_texts(spark, corpus_pipeline.distinct_texts(spark, docs, odd), odd)
    assert kept.columns == docs.columns
    groups = near_duplicates(kept.where("doc_id is not null")).collect()
    assert all(r.doc_id == r.component_id for r in groups)


def test_packed_sequences_hold_every_document(spark, docs, odd):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    packed = corpus_pipeline.packed_sequences(spark, docs, odd).collect()
    assert sorted((r.doc_id for r in packed if r.piece == 0), key=repr) == \
        sorted((r.doc_id for r in docs.select("doc_id").collect()), key=repr)


def test_learned_predictions_cover_every_row(spark, docs, odd):
    ids = sorted((r.doc_id for r in docs.select("doc_id").collect()), key=repr)
    for job, folds, held in ((jobs.language_predictions, 3, 1), (jobs.quality_scores, 5, 0)):
        found = job(spark, odd).collect()
        assert sorted((r.doc_id for r in found), key=repr) == ids
        assert all(0 <= r.score <= 1 for r in found)
        assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == held) for r in found if r.doc_id is not None)


def test_short_texts_can_be_too_far_from_every_language(spark, sf001):
    model = language.fit(read_table(spark, sf001, "documents"))
    chance = random.Random(3)
    # made-up words of letters that seldom stand together
    nonsense = [" ".join("".join(chance.choices("qxzjkvwpbf", k=6)) for _ in range(8)) for _ in range(100)]
    assert sum(model.predict(text)[2] for text in nonsense) >= 95
    assert not model.predict("The water is cold and the house is old")[2]
