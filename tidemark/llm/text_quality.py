"""Text quality by compression.

Two Zstandard dictionaries are built, one from texts labelled good and one from texts labelled bad. A text is cut into
short chunks, and each is compressed with either dictionary: the one that knows the kind of text saves more. The
difference of the two sizes, per byte, says which kind the wording is. Repetition shows only over the whole text, so
the size of the text compressed in one go, per byte, joins it. A logistic curve fitted on labelled texts that the
dictionaries have not seen turns the two into the probability that a text is good.

Null and empty texts have nothing to measure and get the share of good texts among the labelled ones.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.samples import sample_per_label
from tidemark.llm.texts import text_function

CHUNK = 512
DICTIONARY_BYTES = 65_536
LEVEL = 3
GOOD_FROM = 0.3


def _chunks(text: str) -> list[bytes]:
    data = text.encode()
    return [data[at:at + CHUNK] for at in range(0, len(data), CHUNK)]


def _spread_chunks(text: str, most: int) -> list[bytes]:
    """Up to ``most`` chunks at even distances, from the first to the last of the text."""
    chunks = _chunks(text)
    return chunks if len(chunks) <= most else [chunks[k * (len(chunks) - 1) // (most - 1)] for k in range(most)]


def _sizes(good: bytes, bad: bytes) -> Callable[[str], tuple[float, float]]:
    """A function from a text that is not empty to its two measures.

    They are how much smaller the good dictionary makes its chunks than the bad one, and its size when compressed
    as a whole, both per byte.
    """
    by_kind = [zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(d), level=LEVEL, write_dict_id=False,
                                        write_content_size=False) for d in (good, bad)]

    def sizes(text: str) -> tuple[float, float]:
        chunks = _chunks(text)
        with_good, with_bad = (sum(len(c.compress(chunk)) for chunk in chunks) for c in by_kind)
        data = text.encode()
        return (with_bad - with_good) / len(data), len(by_kind[0].compress(data)) / len(data)

    return sizes


@dataclass(frozen=True)
class CompressionClassifier:
    """Fitted model: the two dictionaries, the curve's weights and intercept, and the score of an empty text."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]
    empty: float

    def scorer(self) -> Callable[[str], tuple[float]]:
        sizes = _sizes(self.good, self.bad) if self.good else None

        def score(text: str) -> tuple[float]:
            if not text or sizes is None:
                return (self.empty,)
            odds = np.dot((*sizes(text), 1.0), self.weights)
            return (float(1 / (1 + np.exp(-np.clip(odds, -500, 500)))),)

        return score


def _logistic(x: np.ndarray, y: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Weights and intercept by Newton's method, with a weak pull towards zero so that separable classes converge."""
    scale = np.append(x.std(axis=0) + 1e-9, 1.0)
    design = np.column_stack([x, np.ones(len(x))]) / scale
    w = np.zeros(design.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(len(w))
        w += np.linalg.solve(hessian, design.T @ (y - p) - 0.01 * w)
    return w / scale


def labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents with their label. Labels cover a small part of the table, so this is an ordinary join on the id."""
    known = labels.select("doc_id", "quality").where(F.col("quality").isNotNull()).dropDuplicates(["doc_id"])
    return docs.select("doc_id", "text").join(known, "doc_id")


def fit(labelled: DataFrame, sample_size: int = 3000, sample_chunks: int = 16) -> CompressionClassifier:
    """Fit on rows with ``text`` and ``quality`` (1 good, 0 bad); about ``sample_size`` texts of each are used.

    Half of them go into the dictionaries: ``sample_chunks`` chunks of each, spread evenly over the whole text, reach
    the driver. The other half fit the curve; only their measures reach the driver. With too few texts of either
    label, every score is the share of good texts.
    """
    rows = labelled.select("doc_id", "text", "quality").where(F.col("quality").isin(0, 1) & (F.length("text") > 0))
    counts = {r["quality"]: r["count"] for r in rows.groupBy("quality").count().collect()}
    share = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
    sample = sample_per_label(rows, "quality", sample_size)
    for_curve = F.pmod(F.xxhash64(F.lit("half"), "doc_id"), F.lit(2)) == 1

    spread = text_function(lambda: lambda text: (_spread_chunks(text, sample_chunks),), "chunks array<binary>")
    texts = sorted((r["quality"], [bytes(c) for c in r["s"]["chunks"]]) for r in
                   sample.where(~for_curve).select("quality", spread(F.col("text")).alias("s")).collect())
    good, bad = (_dictionary([chunk for q, chunks in texts if q == quality for chunk in chunks]) for quality in (1, 0))
    if not good or not bad:
        return CompressionClassifier(b"", b"", (0.0, 0.0, 0.0), share)

    measure = text_function(lambda: _sizes(good, bad), "wording double, whole double")
    measured = sorted((r["quality"], r["m"]["wording"], r["m"]["whole"]) for r in
                      sample.where(for_curve).select("quality", measure(F.col("text")).alias("m")).collect())
    table = np.array(measured, float).reshape(-1, 3)
    drawn = (table[:, 0].sum() + 1) / (len(table) + 2)
    weights = _logistic(table[:, 1:], table[:, 0])
    # The sample has another share of good texts than the table; the intercept makes up for it.
    weights[-1] += np.log(share / (1 - share)) - np.log(drawn / (1 - drawn))
    return CompressionClassifier(good, bad, tuple(weights.tolist()), share)


def _dictionary(chunks: list[bytes]) -> bytes:
    """A Zstandard dictionary of the chunks; of too few for training, their plain bytes."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, chunks).as_bytes()
    except zstandard.ZstdError:
        return b"".join(chunks)[-DICTIONARY_BYTES:]


def scorer(model: CompressionClassifier):
    """A column function: struct with the ``score`` of a text."""
    return text_function(model.scorer, "score double")
