"""Every training-text operator on small odd tables, against plain restatements."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import regex
import tiktoken
from tokenizers import Tokenizer

from tidemark.llm import (byte_bpe, exact_duplicates, language, language_model, licenses, near_duplicates, packing,
                          quality_rules, samples, text_quality, token_counts)

WORDS = "river stone light carried over the quiet valley while morning birds sang above cold water and green hills".split()


def _vocabulary(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def _prose(seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


BASE = _prose(1, 200)
# Made-up rows: nulls, empty and very long texts, repeated rows, ties, other scripts, special strings.
ROWS = [
    (1, BASE), (2, BASE), (3, BASE.replace("river", "lake", 1)), (4, None), (5, ""), (6, " \t\n "), (7, "one two"),
    (8, "One  two"), (9, _prose(2, 30_000)), (10, "Σίσυφος 東京 é é <|endoftext|> it's 12345 !!!"), (10, "again"),
    (None, "no id here"), (11, _prose(3, 120) + " licensed under the Apache License, Version 2.0."),
    (12, "x" * 50_000), (13, "x" * 50_000), (14, "# $ % & " * 80),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "made", 0, "clash", "clash") for i, t in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                       "score string, keep_id string").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def _pairs(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)


def test_token_counts_equal_the_library(docs, empty):
    path = _vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    want = [(i, len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in ROWS]
    assert _pairs(token_counts.token_counts(docs, path, 2048), "doc_id", "n_tokens") == sorted(want, key=repr)
    assert token_counts.token_counts(empty, path, 2048).count() == 0


def test_pre_tokens_are_the_matches_of_the_pattern():
    split, chance = byte_bpe.pre_token_splitter(), random.Random(5)
    latin = [chr(c) for c in [*range(0x180), *range(0x2010, 0x2028), 0x20AC]]
    often = [" ", " ", "\n", "a", "é", "1", "½", "'", "s", "'ll", "_", "."]
    for others in ([], ["一", "😀", "\u3000", "\u2028", "Ⅷ"]):
        for _ in range(5000):
            text = "".join(chance.choices([*often * 20, *latin, *others * 20], k=chance.randint(0, 40)))
            assert split(text) == regex.findall(byte_bpe.PRE_TOKENS, text)


def test_byte_pairs_round_trip(docs, empty):
    path = _vocabulary("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PRE_TOKENS, mergeable_ranks=byte_bpe._ranks(path), special_tokens={})
    want = []
    for i, t in ROWS:
        ids = library.encode_ordinary(t or "")
        want.append((i, len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                     hashlib.sha256((t or "").encode()).hexdigest()))
    got = _pairs(byte_bpe.round_trip(docs, path), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
    assert got == sorted(want, key=repr)
    assert byte_bpe.round_trip(empty, path).count() == 0


def test_packing_places_every_piece_once_without_gaps(docs, empty):
    path = _vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, path, 512).collect()
    want = []
    for i, t in ROWS:
        ids = np.array([*library.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        cuts = list(range(len(ids) % 512 or min(len(ids), 512), len(ids), 512))
        want += [(i, k, zlib.crc32(part.tobytes())) for k, part in enumerate(np.split(ids, cuts))]
    assert sorted(((r["doc_id"], r["piece"], r["ids_crc32"]) for r in rows), key=repr) == sorted(want, key=repr)
    places = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == places.get(r["sequence_id"], 0)
        places[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(places.values()) <= 512
    assert len(places) <= -(-sum(places.values()) // 512) + 1
    assert packing.pack_documents(empty, path, 512).count() == 0


def test_packing_plan_uses_every_length_as_often_as_it_occurs():
    rng = np.random.default_rng(5)
    for _ in range(20):
        counts = {int(n): int(c) for n, c in zip(rng.integers(1, 101, 30), rng.integers(1, 50, 30))}
        filled = packing.plan(counts, 100)
        used = {}
        for lengths, times in filled:
            assert sum(lengths) <= 100 and times > 0
            for n in lengths:
                used[n] = used.get(n, 0) + times
        assert used == counts


def test_exact_duplicates_keep_the_smallest_id(docs, empty):
    groups = {}
    for i, t in ROWS:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    want = [(i, min((x for x in ids if x is not None), default=None), len(ids)) for ids in groups.values() for i in ids]
    got = _pairs(exact_duplicates.exact_duplicates(docs), "doc_id", "keep_id", "group_size")
    assert got == sorted(want, key=repr)
    kept = exact_duplicates.without_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_duplicates.exact_duplicates(empty).count() == 0


def test_exact_duplicates_of_a_large_partition(spark):
    # More rows in one partition than Spark hands to Python at once; copies lie far apart.
    rows = spark.range(0, 25_000, 1, 1).selectExpr("id AS doc_id", "CAST(id % 20000 AS string) AS text")
    found = exact_duplicates.exact_duplicates(rows)
    assert found.count() == 25_000
    assert found.where("keep_id != doc_id % 20000 OR group_size != IF(keep_id < 5000, 2, 1)").count() == 0


def test_near_duplicates_link_similar_sets_only(docs, empty):
    got = {(r["doc_id"], r["n_shingles"]): r["component_id"] for r in near_duplicates.near_duplicates(docs).collect()}
    by_id = {i: c for (i, _), c in got.items()}
    assert by_id[1] == by_id[2] == by_id[3] == 1
    assert by_id[7] == 7 and by_id[8] == 7  # fewer than five words: one shingle, letter case does not count
    assert by_id[4] == 4 and by_id[5] == 5 and by_id[6] == 6  # nothing to compare
    assert by_id[12] == by_id[13] == 12 and by_id[9] == 9
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns and not {2, 3, 8, 13} & {r["doc_id"] for r in kept.collect()}
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_a_group_beyond_a_cell_is_compared_in_parts(spark, monkeypatch):
    words = _prose(7, 300).split()
    texts = [(i, " ".join(words[:i] + ["changed"] + words[i + 1:])) for i in range(60)]
    monkeypatch.setattr(near_duplicates, "CELL", 10)
    rows = near_duplicates.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r["component_id"] for r in rows} == {0}


def test_a_group_of_long_documents_is_divided_by_its_shingles(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CELL_SHINGLES", 10_000)
    found = spark.range(200).selectExpr("id", "0L as component")
    signed = spark.range(200).selectExpr("id as doc_id", "500L as n_shingles")
    cells = defaultdict(set)
    for row in near_duplicates._groups_in_cells(found, signed).collect():
        cells[row["cell"]].add(row["doc_id"])
    assert max(map(len, cells.values())) * 500 < 4 * 10_000
    assert len({(a, b) for own in cells.values() for a in own for b in own}) == 200 * 200

    words = _prose(8, 300).split()
    texts = [(i, " ".join(words[:i] + ["changed"] + words[i + 1:])) for i in range(60)]
    monkeypatch.setattr(near_duplicates, "CELL_SHINGLES", 3_000)
    rows = near_duplicates.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r["component_id"] for r in rows} == {0}

    table = near_duplicates._bit_table([np.arange(100_000, dtype=np.uint64)] + [np.arange(10, dtype=np.uint64)] * 1_000)
    assert table.nbytes < 8 * 110_000


def test_licence_templates_take_optional_and_replaceable_words(docs, empty):
    automaton = licenses.TemplateAutomaton("this work [by {2}] is free")
    cases = {"this work is free": True, "this work by a b is free": True, "this work by a b c is free": False,
             "this work is not free": False}
    assert {text: automaton.accepts(text.encode().split(), 0) for text in cases} == cases
    found = {r["doc_id"]: r for r in licenses.scan(docs).collect()}
    assert found[11]["labels"] == "apache,apache-2.0" and found[11]["score"] == 1
    assert found[4]["n_words"] == 0 and found[4]["labels"] == "" and found[4]["first_word"] is None
    assert licenses.scan(empty).count() == 0


def test_licence_notices_match_as_a_whole_only():
    scan = licenses.scanner(licenses.PHRASES, licenses.TEMPLATES)
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial portions of
        the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
        NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
        EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN
        ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR
        OTHER DEALINGS IN THE SOFTWARE."""
    limited = mit.replace("THE SOFTWARE IS", "The Software shall be used for Good, not Evil. THE SOFTWARE IS")
    assert scan(mit)[5:] == ("mit-text", 1.0)
    for changed in (limited, mit.replace("OTHER DEALINGS", "PRIVATE DEALINGS"), mit[:400]):
        assert scan(changed)[5:] == ("", 0.0)

    opening = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
        list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
        copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution. """
    advertising = """3. All advertising materials mentioning features or use of this software must display the following
        acknowledgement: This product includes software developed by the organization. """
    endorsement = """4. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
        promote products derived from this software without specific prior written permission. """
    disclaimer = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
        WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
        PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
        INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
        SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
        THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN
        ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
    assert scan(opening + disclaimer)[5] == "bsd-2-clause-text"
    assert scan(opening + endorsement + disclaimer)[5] == "bsd-3-clause-text"
    assert scan(opening + advertising + endorsement + disclaimer)[5] == "bsd-4-clause-text"
    assert scan(opening + advertising)[5] == ""


def test_quality_rules_count_and_judge(docs, empty):
    found = {r["doc_id"]: r for r in quality_rules.rate(docs).collect()}
    assert found[4]["n_words"] == 0 and not found[4]["kept"]
    assert found[14]["n_symbols"] == 320 and found[14]["base_failed"]
    assert found[1]["kept"]
    assert quality_rules.rate(empty).count() == 0


def test_language_and_quality_learn_from_labels(spark, docs, empty):
    # made-up labels: two word lists stand for two languages, one of them for bad texts
    other = [w[::-1] + "ung" for w in WORDS]
    rows = [(i, " ".join(np.random.default_rng(i).choice(other if i % 2 else WORDS, 80)), "xx" if i % 2 else "en", 1 - i % 2)
            for i in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    model = language.fit(labelled.where("doc_id < 200"))
    held_out = [r for r in rows if r[0] >= 200]
    assert sum(model.predict(text)[0] == lang for _, text, lang, _ in held_out) >= 198
    assert model.predict("12 !?") == ("und", 0.0, True)
    score = text_quality.fit(labelled.where("doc_id < 200")).scorer()
    assert sum((score(text)[0] >= 0.3) == bool(quality) for _, text, _, quality in held_out) >= 195
    assert 0 <= score("")[0] <= 1
    assert language.fit(empty).predict("some text")[0] == "und"
    nothing = labelled.limit(0)
    assert 0 <= text_quality.fit(nothing).scorer()("some text")[0] <= 1


def test_language_measures_each_text_once(spark, monkeypatch):
    measured, plain = spark.sparkContext.accumulator(0), language.text_function

    def counting(make, schema):
        def make_counted():
            of_text = make()

            def counted(text):
                measured.add(1)
                return of_text(text)
            return counted
        return plain(make_counted, schema)

    monkeypatch.setattr(language, "text_function", counting)
    texts = spark.createDataFrame([(i, f"{word} {word}", "en") for i, word in enumerate(WORDS)] + [(99, "", "en")],
                                  "doc_id long, text string, lang string")
    model = language.fit(texts)
    assert measured.value == len(WORDS) + 1
    assert model.predict(WORDS[0])[0] == "en"


def test_a_sample_has_every_label(spark):
    labelled = spark.range(2_400).selectExpr("id as doc_id", "concat('label ', id % 1200) as label")
    assert samples.sample_per_label(labelled, "label", 5).select("label").distinct().count() == 1_200


def test_language_model_counts_tokens(docs, empty):
    rows = {r["doc_id"]: r for r in language_model.score_texts(docs, lambda i: i is not None and i != 9).collect()}
    tokens = [w for i, t in ROWS if i not in (None, 9) for w in [*(t or "").lower().split(), ""]]
    assert rows[9]["train_tokens"] == len(tokens) and rows[9]["n_tokens"] == 30_001
    assert rows[4]["n_tokens"] == 1
    assert language_model.score_texts(empty, lambda i: True).count() == 0


def test_language_model_knows_every_repeated_sequence(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SHARE_TOKENS", 5_000)
    common = _prose(4, 60_000)
    # The rare words make up less than one in ten thousand tokens.
    texts = [(1, common), (2, "amber kite drifts"), (3, "amber kite drifts"), (4, "amber kite"), (5, "amber kite drifts"),
             (6, "drifts kite amber"), (7, "river amber kite unseen")]
    rows = {r["doc_id"]: r for r in language_model.score_texts(
        spark.createDataFrame(texts, "doc_id long, text string").repartition(4), lambda i: i < 5).collect()}

    counts = Counter()
    for text in (t.split() + [""] for i, t in texts if i < 5):
        counts.update(tuple(text[i:i + n]) for n in (1, 2, 3) for i in range(len(text) - n + 1))
    vocabulary = [g[0] for g in counts if len(g) == 1]
    total = sum(counts[w,] for w in vocabulary)
    following = defaultdict(list)
    for sequence, n in counts.items():
        if n >= 2:
            following[sequence[:-1]].append(n - 0.5)

    def probability(context, word):
        if not context:
            return (counts[word,] + 0.5) / (total + 0.5 * (len(vocabulary) + 1))
        seen, n = counts[context], counts[*context, word]
        shorter = probability(context[1:], word)
        return (1 - sum(following[context]) / seen) * shorter + (n - 0.5 if n >= 2 else 0) / seen if seen else shorter

    for context in [(), ("amber",), ("amber", "kite"), ("kite", "drifts"), ("river", "amber"), ("river", "stone")]:
        assert sum(probability(context, w) for w in [*vocabulary, "unseen"]) == pytest.approx(1)
    for i, text in texts:
        words = text.split() + [""]
        expected = sum(np.log10(probability(tuple(words[max(0, at - 2):at]), word)) for at, word in enumerate(words))
        assert rows[i]["score"] == pytest.approx(expected)
        assert rows[i]["base_score"] == pytest.approx(sum(np.log10(probability((), word)) for word in words))
        assert rows[i]["n_known"] == sum(counts[word,] > 0 for word in words)
    assert rows[5]["score"] > rows[5]["base_score"] + 5 and rows[6]["score"] < rows[5]["score"] - 5
