"""Token counts of texts under a byte-pair vocabulary with word ends.

A word's tokens are counted by merging alone: its symbols form a linked list, a heap holds the adjacent pairs by
merge rank, and the lowest-ranked pair is merged until none is left. The count is the number of symbols at the start
less the merges; no token ids are made. A word is counted once per Python worker, which remembers a bounded number
of words.

Null and empty texts have no tokens. White space of any kind, letter case and the order of combining marks do not
change the count. The strings of the vocabulary's special tokens count as one token each where a text contains them.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Callable
from functools import lru_cache

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.texts import text_function, with_text_fields

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
REMEMBERED_WORDS = 600_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary: itself, or one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class WordTokenCounts(dict):
    """Token count by word; a word that is asked for the first time is merged and remembered."""

    def __init__(self, merges: list, word_end: str, remembered: int = REMEMBERED_WORDS):
        super().__init__()
        self.rank = {(a, b): i for i, (a, b) in enumerate(merges)}
        self.word_end = word_end
        self.remembered = remembered
        self.symbol_of = byte_symbols()

    def __missing__(self, word: str) -> int:
        if len(self) >= self.remembered:
            self.clear()
        symbols = [self.symbol_of[b] for b in word.encode()]
        symbols[-1] += self.word_end
        count = self[word] = len(symbols) - self.merge(symbols)
        return count

    def merge(self, symbols: list[str]) -> int:
        """Merge the lowest-ranked adjacent pair, leftmost first, until none is left; the number of merges."""
        rank, n = self.rank, len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i) for i in range(n - 1) if (r := rank.get((symbols[i], symbols[i + 1]))) is not None]
        heapq.heapify(heap)
        merges = 0
        while heap:
            r, i = heapq.heappop(heap)
            j = after[i]
            if j >= n or symbols[i] is None or rank.get((symbols[i], symbols[j])) != r:
                continue  # one of the two was merged since the pair was noted
            symbols[i] += symbols[j]
            symbols[j] = None
            merges += 1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (r := rank.get((symbols[i], symbols[k]))) is not None:
                    heapq.heappush(heap, (r, i))
            if (h := before[i]) >= 0 and (r := rank.get((symbols[h], symbols[i]))) is not None:
                heapq.heappush(heap, (r, h))
        return merges


@lru_cache(maxsize=1)
def _counter(vocabulary: str) -> Callable[[str], int]:
    with open(vocabulary, encoding="utf-8") as f:
        spec = json.load(f)
    merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
    counts = WordTokenCounts(merges, spec["model"]["end_of_word_suffix"])
    special = regex.compile("|".join(regex.escape(t["content"]) for t in spec["added_tokens"]))

    def count(text: str) -> int:
        parts = special.split(text)
        total = len(parts) - 1
        for part in parts:
            if not part.isascii():
                # A capital sigma becomes the plain small one wherever it stands.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
            total += sum(map(counts.__getitem__, WORDS.findall(part.lower())))
        return total

    return count


def token_counts(docs: DataFrame, vocabulary: str, limit: int) -> DataFrame:
    """One row per document: its UTF-8 size, its tokens, and whether they are more than ``limit``.

    ``vocabulary`` is the path of a tokenizer file, present on every machine.
    """
    count = text_function(lambda: lambda text, of=_counter(vocabulary): (len(text.encode()), of(text)),
                          "n_bytes long, n_tokens long")
    return with_text_fields(docs, count).withColumn("over_limit", F.col("n_tokens") > limit)
