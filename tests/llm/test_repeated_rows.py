"""Repeated rows and rows without an id, spread over partitions, each count as documents of their own."""

import hashlib
import os

import pytest

from tidemark.llm import byte_bpe, packing

# Made-up rows: the same ones in several partitions, and different texts without an id.
ROWS = [(1, "the same text")] * 12 + [(None, "alpha"), (None, "beta"), (None, "alpha"), (None, None), (None, ""), (None, None)]


@pytest.fixture
def docs(spark):
    parts = [spark.createDataFrame([row], "doc_id long, text string").coalesce(1) for row in ROWS]
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.union(part)
    return whole


def _vocabulary(name):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_each_row_keeps_its_own_text(docs):
    got = byte_bpe.round_trip(docs, _vocabulary("byte_bpe_50k.tiktoken")).select("doc_id", "decoded_sha256").collect()
    want = [(i, hashlib.sha256((text or "").encode()).hexdigest()) for i, text in ROWS]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_each_piece_has_a_place_of_its_own(docs):
    places = packing.pack_documents(docs, _vocabulary("byte_bpe_50k.json"), 8).collect()
    assert len(places) == len(ROWS)
    sequences = {}
    for r in places:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 8
