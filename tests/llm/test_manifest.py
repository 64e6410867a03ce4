"""Merkle manifests against a plain tree in Python."""

from hashlib import sha256

import numpy as np
import pytest

from tidemark.llm import manifest as M

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, tree string"


def _h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    fields = (row[i] for i in (0, 3, 2, 4, 1))
    return _h(*["-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields])


def _tree(nodes):
    """The root of some leaves, and for each leaf the steps up as (siblings on the left, on the right)."""
    steps, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = nodes[place // 2 * 2:place // 2 * 2 + 2]
            steps[i].append((run[:place % 2], run[place % 2 + 1:]))
            at[i] = place // 2
        nodes = [_h(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], steps


def expected(rows, presented):
    trees = {}
    for row, now in zip(rows, presented):
        trees.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, _leaf(row), _leaf(now)))
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    grown = {lang: _tree([leaf for *_, leaf, _ in sorted(trees[lang])]) for lang in order}
    root, tops = _tree([grown[lang][0] for lang in order])
    out = []
    for lang, top in zip(order, tops):
        subroot, ways = grown[lang]
        for (known, doc_id, leaf, now), way in zip(sorted(trees[lang]), ways):
            folded = now
            for left, right in way + top:
                folded = _h(*left, folded, *right)
            proof = _h(*[s for left, right in way + top for s in left + right])
            out.append((doc_id if known else None, leaf, subroot, root, proof, folded, folded == root))
    return sorted(out, key=repr)


def _rows(n, langs):
    """Made-up documents; some fields are null, one text is long."""
    return [(i, [None, "", "é" * i, "x" * 9000][i % 4], langs[i * i % len(langs)], [None, "web"][i % 2], i % 5 or None, "clash", "clash")
            for i in range(n)]


@pytest.mark.parametrize("rows", [
    _rows(1, ["en"]), _rows(2, ["en"]), _rows(9, ["en"]), _rows(300, [None, "", "en", "de", "日本"]),
    _rows(77, ["en"]) + [(1000, "one", "fr") + (None,) * 4],
    # repeated rows and rows without an id
    _rows(20, ["en", "de"]) + [_rows(20, ["en", "de"])[7]] * 3 + [(None, t, "en") + (None,) * 4 for t in "ab"],
])
def test_proofs_equal_those_of_a_plain_tree(spark, tmp_path, monkeypatch, rows):
    monkeypatch.setattr(M, "MAX_HEIGHT", 3)  # several levels of blocks
    changed = [r[:4] + (r[4] + 1,) + r[5:] if r[4] and r[0] and rows.count(r) == 1 and r[0] % 3 == 0 else r for r in rows]
    built = M.build(spark.createDataFrame(rows, SCHEMA).repartition(5), f"{tmp_path}/manifest")
    got = M.verify(spark.createDataFrame(changed, SCHEMA).repartition(3), built).collect()
    assert sorted([tuple(r) for r in got], key=repr) == expected(rows, changed)


def test_missing_documents_are_not_verified(spark, tmp_path):
    docs = spark.createDataFrame(_rows(5, ["en"]), SCHEMA)
    got = M.verify(docs.where("doc_id <> 3"), M.build(docs, f"{tmp_path}/manifest"))
    assert {r.doc_id: (r.folded_root is None, r.verified) for r in got.collect()} == {
        i: (i == 3, i != 3) for i in range(5)}


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], SCHEMA)
    built = M.build(docs, f"{tmp_path}/manifest")
    assert M.verify(docs, built).count() == M.roots(spark, built).count() == 0


@pytest.mark.parametrize("levels", range(1, 9))
def test_layout_gives_each_node_one_place_and_keeps_subtrees_together(levels):
    places = [M.address(levels, depth, np.arange(1 << depth)) for depth in range(levels)]
    assert sorted(np.concatenate(places)) == list(range((1 << levels) - 1))
    top = levels // 2
    if top:
        for block in range(1 << top):
            width = [places[d][block << (d - top):(block + 1) << (d - top)] for d in range(top, levels)]
            assert np.ptp(np.concatenate(width)) == (1 << (levels - top)) - 2
