"""Language identification by the nearest of several centroids per language.

A text becomes a vector of its letter sequences of three bytes, hashed into a fixed number of places, weighted by
TF-IDF and scaled to length one. The texts of each language are clustered, so that a language written in different
ways has several centroids. A new text gets the language of the centroid with the largest cosine.

A text that is far from every centroid is marked as rejected. How far is too far depends on its length, as a few words
are far from everything by nature: the limits of each language come from shortened copies of its training texts.

Null texts and texts without a letter are ``und``, with score 0, and rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.samples import sample_per_label
from tidemark.llm.texts import LOWER_ASCII, text_function
from tidemark.session import work_dir

PLACES = 1 << 13
UNKNOWN = "und"
COPY_LENGTHS = [2 ** k for k in range(10)]  # of the shortened copies, in letter sequences
LETTER = regex.compile(r"\p{L}")
# Everything in ASCII but letters becomes a space; lower case.
LETTERS_ONLY = bytes(LOWER_ASCII[b] if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))


def letter_sequences(text: str) -> np.ndarray:
    """The places of the three-byte sequences of the text, in its order; runs of spaces count as one."""
    data = np.frombuffer(b" " + b" ".join(text.encode().translate(LETTERS_ONLY).split()) + b" ", np.uint8)
    data = data.astype(np.uint32)
    codes = (data[:-2] * np.uint32(0x10000) + data[1:-1] * np.uint32(0x100) + data[2:]) * np.uint32(0x9E3779B1)
    return codes >> np.uint32(19)


def _unit_vector(places: np.ndarray, weights: np.ndarray) -> np.ndarray:
    vector = np.log1p(np.bincount(places, minlength=PLACES)) * weights
    return (vector / (np.linalg.norm(vector) or 1)).astype(np.float32)


@dataclass(frozen=True)
class Centroids:
    """Fitted model: weights per place, centroids as rows, their languages, and for each the least cosine by length.

    Column k of ``least`` holds for texts of at least ``COPY_LENGTHS[k]`` letter sequences, up to the next length.
    """

    weights: np.ndarray
    rows: np.ndarray
    languages: list[str]
    least: np.ndarray

    def predict(self, text: str) -> tuple[str, float, bool]:
        """Language, cosine with its nearest centroid, and whether that is too far."""
        if not self.languages or not LETTER.search(text):
            return UNKNOWN, 0.0, True
        places = letter_sequences(text)
        cosines = self.rows @ _unit_vector(places, self.weights)
        best = int(cosines.argmax())
        length = int(np.searchsorted(COPY_LENGTHS, len(places), side="right")) - 1
        return self.languages[best], float(np.clip(cosines[best], 0, 1)), bool(cosines[best] < self.least[best, length])


def _cluster(vectors: np.ndarray, clusters: int, rounds: int = 10) -> np.ndarray:
    """Centroids by spherical k-means that starts from vectors far from each other."""
    chosen = [0]
    nearest = vectors @ vectors[0]
    while len(chosen) < min(clusters, len(vectors)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, vectors @ vectors[chosen[-1]])
    rows = vectors[chosen]
    for _ in range(rounds):
        member = (vectors @ rows.T).argmax(axis=1)
        sums = np.stack([vectors[member == k].sum(axis=0) if (member == k).any() else rows[k] for k in range(len(rows))])
        rows = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return rows


def _measures(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The places that the whole text hits, how often, and the sequences in its middle for the shortened copies."""
    places = letter_sequences(text)
    hit, counts = np.unique(places, return_counts=True)
    start = max(0, (len(places) - COPY_LENGTHS[-1]) // 2)
    return hit.astype(np.int32), counts.astype(np.int64), places[start:start + COPY_LENGTHS[-1]].astype(np.int32)


def _language_fitter(weights: np.ndarray, clusters: int, tolerance: float):
    """A function from the measured texts of one language to its centroids with their least cosines."""

    def least_cosines(middles: list[np.ndarray], rows: np.ndarray) -> np.ndarray:
        least = []
        for length in COPY_LENGTHS:
            copies = [_unit_vector(m[:length], weights) for m in middles if len(m) >= length]
            # Where no text is that long, the limit for shorter ones holds.
            least.append(np.quantile((np.stack(copies) @ rows.T).max(axis=1), 0.01) * tolerance if copies
                         else least[-1] if least else 0.0)
        return np.array(least)

    def fit_language(texts: pa.Table) -> pa.Table:
        found = sorted(zip(*(texts.column(c).to_pylist() for c in ("places", "counts", "middle"))))
        vectors = np.zeros((len(found), PLACES), np.float32)
        for vector, (places, counts, _) in zip(vectors, found):
            vector[places] = np.log1p(counts) * weights[places]
            vector /= np.linalg.norm(vector) or 1
        rows = _cluster(vectors, clusters).astype(np.float32)
        least = least_cosines([np.array(middle, np.int64) for *_, middle in found], rows)
        return pa.table({"lang": pa.array([texts.column("lang")[0].as_py()] * len(rows), pa.string()),
                         "centroid": pa.array([row.tobytes() for row in rows], pa.binary()),
                         "least": pa.array([least.tolist()] * len(rows), pa.list_(pa.float64()))})

    return fit_language


def fit(labelled: DataFrame, sample_size: int = 400, clusters: int = 4, tolerance: float = 0.5) -> Centroids:
    """Fit on rows with ``text`` and ``lang``; about ``sample_size`` texts of each language are used, as wholes.

    A text is later rejected when its cosine is under ``tolerance`` times that of the farthest training text of its
    length but one in a hundred. Each language is clustered in a task of its own; only centroids, limits and the
    number of texts for each place reach the driver.
    """
    rows = labelled.select("doc_id", "text", "lang").where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    measure = text_function(lambda: _measures, "places array<int>, counts array<long>, middle array<int>")
    path = work_dir(labelled.sparkSession, "language_sample")
    (sample_per_label(rows, "lang", sample_size).select("lang", measure(F.col("text")).alias("found"))
     .select("lang", "found.*").write.parquet(path))
    # Texts without letters are left out here: a condition before the write would measure every text twice.
    sample = labelled.sparkSession.read.parquet(path).where(F.size("places") > 0)

    texts_with = np.zeros(PLACES)
    for place, texts in sample.select(F.explode("places").alias("place")).groupBy("place").count().collect():
        texts_with[place] = texts
    weights = np.log((1 + sample.count()) / (1 + texts_with)) + 1
    found = sorted(sample.groupBy("lang").applyInArrow(_language_fitter(weights, clusters, tolerance),
                                                       "lang string, centroid binary, least array<double>").collect())
    return Centroids(weights, np.array([np.frombuffer(r["centroid"], np.float32) for r in found]).reshape(-1, PLACES),
                     [r["lang"] for r in found], np.array([r["least"] for r in found]).reshape(-1, len(COPY_LENGTHS)))


def predictor(model: Centroids):
    """A column function: struct of ``lang_pred``, ``score`` and ``rejected``."""
    return text_function(lambda: model.predict, "lang_pred string, score double, rejected boolean")
