"""Document quality from rules that vote.

Each rule looks at one property of a text and votes good, bad, or abstains. How far a rule can be trusted is not set
by hand: expectation-maximisation over the votes of all documents estimates how often each rule votes good or bad
for good and for bad texts, and every document gets the probability of being good that follows from its votes. The
estimation only needs the number of documents per pattern of votes, of which there are at most 3 to the power of the
number of rules.

Two hard limits come first: a text with fewer than 50 words, or more than half of it in repeated three-word windows,
fails whatever the rules say. Null and empty texts have no words and fail.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shingles import window_hashes, word_hashes
from tidemark.llm.texts import text_function, with_text_fields
from tidemark.session import work_dir

SPACES = " \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(ord("A"), ord("Z") + 1))
LETTERS = bytes(b for b in range(256) if b >= 0x80 or chr(b).isalpha())
MIN_WORDS = 50

# Per rule: the measure, the range that counts as good and the range that counts as bad; between them it abstains.
RULES: dict[str, tuple[Callable, tuple[float, float], tuple[float, float]]] = {
    "length": (lambda m: m["n_words"], (120, 1e9), (0, 60)),
    "word_length": (lambda m: m["word_chars"] / m["n_words"], (3, 9), (12, 1e9)),
    "symbols": (lambda m: m["n_symbols"] / m["n_words"], (-1, 0.02), (0.1, 1e9)),
    "letters": (lambda m: m["n_letters"] / m["n_filled"], (0.95, 1), (0, 0.88)),
    "repeated_lines": (lambda m: m["n_dup_lines"] / m["n_lines"], (-1, 0.05), (0.3, 2)),
    "repeated_windows": (lambda m: m["n_repeat_words"] / m["n_words"], (-1, 0.1), (0.3, 2)),
    "capitals": (lambda m: m["n_upper"] / m["word_chars"], (-1, 0.1), (0.3, 2)),
    "exclamations": (lambda m: m["n_exclaim"] / m["n_words"], (-1, 0.05), (0.3, 1e9)),
}


def measure(text: str) -> dict[str, int]:
    """The counts that the rules use, over the whole text."""
    data = text.encode()
    words = data.split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    windows = window_hashes(word_hashes(words), 3) if len(words) > 3 else np.empty(0, np.uint64)
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    covered = np.zeros(len(words) + 2, bool)
    repeated = np.flatnonzero(times[which] > 1)
    for place in range(3):
        covered[repeated + place] = True
    return {"n_words": len(words), "word_chars": len(text) - sum(map(text.count, SPACES)),
            "n_symbols": len(data) - len(data.translate(None, SYMBOLS)), "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": int(covered.sum()), "n_lines": len(lines),
            "n_filled": sum(map(len, words)), "n_letters": len(data) - len(data.translate(None, LETTERS)),
            "n_upper": len(data) - len(data.translate(None, UPPER)), "n_exclaim": data.count(b"!")}


def votes(measured: dict[str, int]) -> list[int]:
    """1 (bad), 2 (abstains) or 3 (good) per rule; without words all abstain."""
    if not measured["n_words"]:
        return [2] * len(RULES)
    values = [(of(measured), good, bad) for of, good, bad in RULES.values()]
    return [3 if good[0] < v <= good[1] else 1 if bad[0] <= v <= bad[1] else 2 for v, good, bad in values]


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[float, np.ndarray]:
    """Log odds of a good text, and per rule and vote the log of how much likelier good texts get it than bad ones.

    ``patterns`` has a row of votes per pattern, ``counts`` the documents that show it. At the start a bad vote
    weighs much and a good one little, as most bad texts break few rules; a little of that stays in every round.
    """
    n_rules = len(RULES)
    prior = np.array([[[0.02, 0.18, 0.8]] * n_rules, [[0.3, 0.2, 0.5]] * n_rules])
    shown = np.stack([patterns == v for v in (1, 2, 3)], axis=2).astype(float)
    share, likelihood = 0.8, prior
    weight = 1 + 0.01 * counts.sum()
    for _ in range(rounds):
        log_good, log_bad = (np.einsum("prv,rv->p", shown, np.log(table)) for table in likelihood)
        good = 1 / (1 + np.exp(np.clip(log_bad - log_good - np.log(share / (1 - share)), -500, 500)))
        share = (counts @ good + 8) / (counts.sum() + 10)
        likelihood = np.stack([(np.einsum("p,prv->rv", counts * of, shown) + weight * start)
                               / ((counts * of).sum() + weight) for of, start in zip((good, 1 - good), prior)])
    return float(np.log(share / (1 - share))), np.log(likelihood[0] / likelihood[1])


def rate(docs: DataFrame, least_probability: float = 0.5) -> DataFrame:
    """Counts, hard limits, probability of good quality and verdict for every document."""
    fields = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def find(text: str) -> tuple:
        measured = measure(text)
        return (*(measured[f] for f in fields), votes(measured))

    schema = ", ".join(f"{f} long" for f in fields) + ", votes array<int>"
    path = work_dir(docs.sparkSession, "quality_rules")
    with_text_fields(docs, text_function(lambda: find, schema)).write.parquet(path)
    measured = docs.sparkSession.read.parquet(path)

    seen = measured.groupBy("votes").count().collect()
    patterns = np.array([r["votes"] for r in seen], int).reshape(-1, len(RULES))
    odds, weights = estimate(patterns, np.array([r["count"] for r in seen], float))
    for rule, by_vote in enumerate(weights):
        odds = odds + F.element_at(F.array(*map(F.lit, by_vote.tolist())), F.col("votes")[rule])
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    good = 1 / (1 + F.exp(-odds))
    return measured.select("doc_id", *fields, failed.alias("base_failed"),
                           (~failed & (good >= least_probability)).alias("kept"), good.alias("good_probability"))
