"""Ranked search against scores computed one by one."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import ranked_search as R

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCUMENTS = "doc_id long, text string, score long, rank int, numbers string"


def _words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(docs, queries, k):
    bags = [(doc_id, Counter(_words(text))) for doc_id, text, *_ in docs]
    bags = [(doc_id, bag, sum(bag.values())) for doc_id, bag in bags if bag]
    n_docs, total = len(bags), sum(n for *_, n in bags)
    holders = Counter(w for _, bag, _ in bags for w in bag)
    out = []
    for item, text in queries:
        scores = []
        for doc_id, bag, n in bags:
            m = 75 + 25 * n * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[w] + 1)))
                        * (10**9 * bag[w] // (1000 * bag[w] + 12 * m)) for w in _words(text) if bag[w])
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0))
        out += [(item, rank, None if no_id else doc_id, -score)
                for rank, (score, no_id, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return out


def _texts(rng, n):
    """Made-up texts of words with very different frequencies."""
    vocabulary = [f"w{i}" for i in range(400)]
    weights = [1 / (i + 1) for i in range(400)]
    return [" ".join(rng.choices(vocabulary, weights, k=rng.choice([1, 5, 60, 300]))) for _ in range(n)]


@pytest.mark.parametrize("block_words", [R.BLOCK_WORDS, 50])
def test_equal_to_scoring_every_document(spark, monkeypatch, block_words):
    monkeypatch.setattr(R, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(R, "TREE_DOCUMENTS", 300)
    rng = random.Random(3)
    texts = _texts(rng, 900)
    texts += texts[:5] * 30 + [None, "", "!!!", "É é東京 w1-W2_w3", "w390 " * 50_000]  # copies, ties, odd and very long ones
    docs = [(i, t, 0, 0, "clash") for i, t in enumerate(texts)] + [(7, texts[7], 0, 0, "clash"), (None, texts[7], 0, 0, "clash")]
    queries = list(enumerate(_texts(rng, 25) + [None, "", "unknownword", "東京 É", "W390 w390 w1"])) + [(3, "w5 w300")]
    got = R.search(spark.createDataFrame(docs, DOCUMENTS).repartition(3),
                   spark.createDataFrame(queries, "item_id long, text string").coalesce(1), k=7)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected(docs, queries, 7), key=repr)


def test_empty_tables(spark):
    docs, queries = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), "item_id long, text string"
    assert R.search(docs, spark.createDataFrame([], queries)).count() == 0
    assert R.search(docs.limit(0), spark.createDataFrame([(1, "a")], queries)).count() == 0


def test_far_subtrees_are_not_scored():
    """Documents in two groups without common words: a query from one never opens the other."""
    rng = np.random.default_rng(1)
    rows = [np.sort(rng.choice(50, 10, replace=False)) + 50 * (i % 2) for i in range(1000)]
    sizes = np.full(len(rows), 10)
    vectors = R.Vectors(np.arange(len(rows)), np.cumsum(sizes) - sizes, np.concatenate(rows), np.full(10 * len(rows), 500))
    tree = R.grow_tree(vectors, np.ones(100), np.zeros(100))
    query = np.zeros(100)
    query[rows[0]] = 1
    best = R.BestDocuments(1)
    scored = R.search_tree(tree, query.astype(np.int64), query, float(np.linalg.norm(query)), best)
    assert best.ids.tolist() == [0] and best.scores.tolist() == [5000] and scored <= 500
