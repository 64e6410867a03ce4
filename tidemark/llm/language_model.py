"""Scoring texts with an n-gram model that is trained on the same corpus.

Words are runs of anything but ASCII white space, in lower case; every text ends with one end token. The probability
of a single word comes from its count among all training tokens. Every sequence of two and three words that occurs at
least ``LEAST`` times in training is in the model, so the model grows with the corpus and is never in one place.

The model is an automaton: a state is a context of up to two words, an arc takes the next word of a known sequence at
its smoothed probability, and a failure arc leads to the next shorter context at the backoff weight. Each block of
documents gets the part of the automaton that its own texts can reach. Its texts are then walked from left to right, all
of them at once: each carries its state from word to word and adds up the logs of the arcs that it takes.

Sequences are told apart by hashes, which grow with the corpus so that two of a kind stay as rare (single words always have
63 bits). The hashes of all blocks are dealt into shares of bounded size, where equal ones meet and their counts are added
up; the sums go back to the blocks.

A null or empty text is scored as its end token alone. Documents without an id are scored but never trained on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shingles import window_hashes, word_hashes
from tidemark.llm.texts import LOWER_ASCII
from tidemark.llm.word_blocks import SCHEMA, unpack_numbers, unpack_words, word_blocks
from tidemark.session import work_dir

END = b""
LEAST = 2
DISCOUNT = 0.5
ORDER = 3
SHARE_TOKENS = 2_000_000
BLOCK_TOKENS = 1_000_000
STRETCH = 300  # words
SPARE_BITS = 24  # bits of a sequence's hash beyond those that number all positions of the corpus

DEALT = "block long, share long, keys binary, times binary"
SUMS = "block long, share long, sums binary, tokens long, words long"


def _pack(values: np.ndarray) -> bytes:
    """Compressed 64-bit numbers; bytes of equal weight lie together."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(planes).tobytes())


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys in order, a position of each, and for every position the number of its key."""
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    number = np.empty(len(keys), np.int64)
    number[order] = np.cumsum(new) - 1
    return ordered[new], order[new], number


class Sequences:
    """The distinct sequences of one to ``ORDER`` words in a block of documents.

    By length of sequence, less one: ``keys`` has their hashes, odd for single words and even for others; ``at`` has for
    every position the number of the sequence that ends there, or -1 where the text is too short; ``last`` has for every
    sequence a position where it ends.
    """

    def __init__(self, row: dict, positions: int):
        told_apart = ~np.uint64((1 << max(1, 64 - SPARE_BITS - positions.bit_length())) - 1)
        self.doc_ids, self.lengths = row["doc_ids"], np.array(row["lengths"], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        words, numbers = word_hashes(unpack_words(row["words"])), unpack_numbers(row["numbers"])
        hashes, place = words[numbers], np.arange(len(numbers)) - np.repeat(self.starts, self.lengths)
        self.keys, self.at, self.last = [words | np.uint64(1)], [numbers], [None]
        for size in range(2, ORDER + 1):
            ends = np.flatnonzero(place >= size - 1)
            keys, one, number = _distinct(window_hashes(hashes, size)[ends - size + 1] & told_apart)
            at = np.full(len(numbers), -1, np.int32)
            at[ends] = number
            self.keys.append(keys)
            self.at.append(at)
            self.last.append(ends[one])

    def by_length(self, values: np.ndarray) -> list[np.ndarray]:
        """Divides values of all sequences, or of all but the longest, by length of sequence."""
        return np.split(values, np.cumsum([len(k) for k in self.keys])[:-1])

    def contexts(self, totals: list[np.ndarray]) -> np.ndarray:
        """Which sequences, of all but the longest, may be contexts of known sequences."""
        return np.concatenate(totals[:-1]) >= LEAST


def _deal(block: int, keys: np.ndarray, times: np.ndarray, shares: int) -> pa.Table:
    """Keys and their counts, one row per share. A share is a range of keys."""
    order = np.argsort(keys)
    keys, times = keys[order], times[order]
    found, starts = np.unique(((keys >> np.uint64(32)) * np.uint64(shares)) >> np.uint64(32), return_index=True)
    slices = [slice(a, b) for a, b in zip(starts, [*starts[1:], len(keys)])]
    return pa.table({"block": pa.array([block] * len(found), pa.int64()), "share": pa.array(found.astype(np.int64)),
                     "keys": pa.array([_pack(np.diff(keys[s], prepend=np.uint64(0))) for s in slices], pa.binary()),
                     "times": pa.array([_pack(times[s]) for s in slices], pa.binary())})


def _add_up(share: pa.Table) -> pa.Table:
    """Replaces the counts of each row by those of all rows, doubled, and one more where a key is first met.

    ``tokens`` and ``words`` sum up the single words that are first met in a row and occur at all.
    """
    keys = [np.cumsum(_unpack(k), dtype=np.uint64) for k in share.column("keys").to_pylist()]
    times = np.concatenate([_unpack(t) for t in share.column("times").to_pylist()]).astype(np.int64)
    distinct, first, number = _distinct(np.concatenate(keys))
    totals = np.zeros(len(distinct), np.int64)
    np.add.at(totals, number, times)
    sums = 2 * totals[number]
    sums[first] += 1
    single = np.zeros(len(sums), np.int64)
    single[first] = np.where(distinct & np.uint64(1), totals, 0)
    cuts = np.cumsum([len(k) for k in keys])[:-1]
    singles = np.split(single, cuts)
    return pa.table({"block": share.column("block"), "share": share.column("share"),
                     "sums": pa.array([_pack(s) for s in np.split(sums, cuts)], pa.binary()),
                     "tokens": pa.array([int(s.sum()) for s in singles], pa.int64()),
                     "words": pa.array([int(np.count_nonzero(s)) for s in singles], pa.int64())})


def _sums(keys: np.ndarray, rows: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """The sums that came back for the keys of a block, and which keys were first met there."""
    sums = np.zeros(len(keys), np.int64)
    parts = [_unpack(r["sums"]) for r in sorted(rows, key=lambda r: r["share"])]
    sums[np.argsort(keys)] = np.concatenate([*parts, np.empty(0, np.uint64)]).astype(np.int64)
    return sums >> 1, (sums & 1).astype(bool)


def _count_sequences(in_training: Callable[[int | None], bool], positions: int):
    shares = _shares(positions)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = Sequences(row, positions)
                chosen = np.repeat(np.array([in_training(i) for i in found.doc_ids], bool), found.lengths)
                times = [np.bincount(at[chosen & (at >= 0)], minlength=len(keys))
                         for at, keys in zip(found.at, found.keys)]
                yield from _deal(row["block"], np.concatenate(found.keys), np.concatenate(times), shares).to_batches()

    return count


def _count_after_contexts(positions: int):
    """Twice the discounted count of the known sequences that go on from each context."""
    shares = _shares(positions)
    def count(block: pa.Table, totals: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        found = Sequences(row, positions)
        sums, first = _sums(np.concatenate(found.keys), totals.to_pylist())
        totals, first = found.by_length(sums), found.by_length(first)
        after = []
        for n in range(1, ORDER):
            # Each sequence of the corpus is counted in one block.
            own = first[n] & (totals[n] >= LEAST)
            counts = np.zeros(len(found.keys[n - 1]), np.int64)
            np.add.at(counts, found.at[n - 1][found.last[n][own] - 1], 2 * totals[n][own] - int(2 * DISCOUNT))
            after.append(counts)
        may = found.contexts(totals)
        return _deal(row["block"], np.concatenate(found.keys[:-1])[may], np.concatenate(after)[may], shares)

    return count


class Automaton:
    """Arcs by state and word, with the log of their probability and the state they lead to; failure arcs by state.

    State 0 is the empty context, from which every word of the block has an arc.
    """

    def __init__(self, found: Sequences, totals: list[np.ndarray], after: list[np.ndarray], single: np.ndarray):
        self.words = len(found.keys[0])
        state_of, states = [], 1
        for counts in after:  # a context without known continuations needs no state
            numbered = np.where(counts > 0, np.cumsum(counts > 0) - 1 + states, 0)
            states += int(np.count_nonzero(counts))
            state_of.append(numbered)
        self.failure, self.backoff = np.zeros(states, np.int64), np.zeros(states)
        keys, logs, targets = [np.arange(self.words)], [np.log10(single)], [state_of[0]]
        shorter = single
        for n in range(1, ORDER):
            remaining = 1 - after[n - 1] / np.maximum(2 * totals[n - 1], 1)
            own = state_of[n - 1] > 0
            self.backoff[state_of[n - 1][own]] = np.log10(remaining[own])
            last = found.last[n]
            context, suffix, word = found.at[n - 1][last - 1], found.at[n - 1][last], found.at[0][last]
            known = totals[n] >= LEAST
            arcs = (remaining[context] * shorter[suffix]
                    + np.where(known, totals[n] - DISCOUNT, 0) / np.maximum(totals[n - 1][context], 1))
            reached = state_of[n - 1][suffix]
            if n < ORDER - 1:
                longer = state_of[n]
                self.failure[longer[longer > 0]] = reached[longer > 0]
                reached = np.where(longer > 0, longer, reached)
            if n > 1:  # a suffix that is no state stands for its own last word
                reached = np.where(reached > 0, reached, state_of[0][word])
            keys.append((state_of[n - 1][context] * self.words + word)[known])
            logs.append(np.log10(arcs[known]))
            targets.append(reached[known])
            shorter = arcs
        keys = np.concatenate(keys)
        order = np.argsort(keys)
        self.keys, self.logs, self.targets = keys[order], np.concatenate(logs)[order], np.concatenate(targets)[order]

    def walk(self, numbers: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Log10 probability of each text, given by where it starts in the word numbers and its length.

        Long texts are walked in stretches at the same time. As a state stands for the last words alone, a stretch finds
        its own by beginning a few words early.
        """
        pieces = -(-lengths // STRETCH)
        text = np.repeat(np.arange(len(lengths)), pieces)
        offset = (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * STRETCH
        early = np.minimum(offset, ORDER - 1)
        starts, sizes = starts[text] + offset - early, np.minimum(lengths[text] - offset, STRETCH) + early
        order = np.argsort(-sizes)
        starts, early, ended = starts[order], early[order], np.searchsorted(np.sort(sizes), np.arange(sizes.max()), side="right")
        states, scores = np.zeros(len(text), np.int64), np.zeros(len(text))
        for step, done in enumerate(ended):
            live = len(text) - done
            words, state = numbers[starts[:live] + step], states[:live]
            wanted = state * self.words + words
            arcs = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            failed = np.flatnonzero(self.keys[arcs] != wanted)
            while len(failed):
                scores[failed] += self.backoff[state[failed]]
                state[failed] = self.failure[state[failed]]
                wanted = state[failed] * self.words + words[failed]
                arcs[failed] = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
                failed = failed[self.keys[arcs[failed]] != wanted]
            scores[:live] += self.logs[arcs]
            states[:live] = self.targets[arcs]
            if step < ORDER - 1:
                scores[early > step] = 0  # these words belong to the stretch before
        return np.bincount(text[order], scores, len(lengths))


def _score(total: int, distinct: int, positions: int):
    def score(block: pa.Table, sums: pa.Table) -> pa.Table:
        found, sums = Sequences(block.to_pylist()[0], positions), sums.to_pylist()
        totals = found.by_length(_sums(np.concatenate(found.keys), [r for r in sums if not r["after"]])[0])
        may = found.contexts(totals)
        after = np.zeros(len(may), np.int64)
        after[may] = _sums(np.concatenate(found.keys[:-1])[may], [r for r in sums if r["after"]])[0]
        after = found.by_length(after)[:ORDER - 1]

        single = (totals[0] + 0.5) / (total + 0.5 * (distinct + 1))
        scores = Automaton(found, totals, after, single).walk(found.at[0], found.starts, found.lengths)

        def by_text(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, found.starts)

        return pa.table({"doc_id": pa.array(found.doc_ids, pa.int64()), "n_tokens": found.lengths,
                         "n_known": by_text((totals[0] > 0)[found.at[0]].astype(np.int64)),
                         "train_tokens": np.full(len(found.lengths), total, np.int64),
                         "base_score": by_text(np.log10(single)[found.at[0]]), "score": scores})

    return score


def _shares(positions: int) -> int:
    return 1 + positions // SHARE_TOKENS


def score_texts(docs: DataFrame, in_training: Callable[[int | None], bool]) -> DataFrame:
    """Log10 probability of every text under the word counts alone, and under the whole model.

    ``in_training`` says by its id whether a document is learned from.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "language_model")
    (word_blocks(docs, lambda: lambda text: [*text.encode().translate(LOWER_ASCII).split(), END],
                 BLOCK_TOKENS)
     .withColumn("block", F.monotonically_increasing_id()).write.parquet(f"{path}/blocks"))
    blocks = spark.read.schema(SCHEMA).parquet(f"{path}/blocks")
    positions = blocks.select(F.explode("lengths").alias("n")).agg(F.sum("n").alias("n")).first()["n"] or 0
    (blocks.mapInArrow(_count_sequences(in_training, positions), DEALT).groupBy("share").applyInArrow(_add_up, SUMS)
     .write.parquet(f"{path}/totals"))
    totals = spark.read.schema(SUMS).parquet(f"{path}/totals")
    sums = totals.agg(F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens"),
                      F.coalesce(F.sum("words"), F.lit(0)).alias("words")).first()
    after = (blocks.groupBy("block").cogroup(totals.select("block", "share", "sums").groupBy("block"))
             .applyInArrow(_count_after_contexts(positions), DEALT).groupBy("share").applyInArrow(_add_up, SUMS))
    both = (totals.select("block", "share", "sums", F.lit(False).alias("after"))
            .union(after.select("block", "share", "sums", F.lit(True))))
    return blocks.groupBy("block").cogroup(both.groupBy("block")).applyInArrow(
        _score(sums["tokens"], sums["words"], positions),
        "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
