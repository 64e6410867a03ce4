"""Documents as blocks of word numbers, so that a job can treat each distinct word of a block once.

A block holds some neighbouring documents. It lists its distinct words once, and keeps for every position of every
document the number of the word that stands there. A corpus-wide job then moves the distinct words of blocks through a
shuffle, not the words of all positions. Blocks have a bounded number of words, but for a single document that is
longer by itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame

SCHEMA = "block long, doc_ids array<long>, lengths array<int>, words binary, numbers binary"
BLOCK_WORDS = 2_000_000
BETWEEN_WORDS = b"\xff"  # does not occur in UTF-8


class _Numbers(dict):
    """Numbers words from 0 in the order in which they are first asked for."""

    def __missing__(self, word: bytes | str) -> int:
        number = self[word] = len(self)
        return number


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Compressed int32 numbers; bytes of equal weight lie together, which compresses small numbers well."""
    planes = numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(planes).tobytes())


def unpack_numbers(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<i4").ravel()


def pack_words(words: list[bytes]) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(b"".join(word + BETWEEN_WORDS for word in words))


def unpack_words(packed: bytes) -> list[bytes]:
    return zstandard.ZstdDecompressor().decompress(packed).split(BETWEEN_WORDS)[:-1]


def texts_in_parts(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[tuple]:
    """(doc_id, text) of every row, of which few at a time are Python objects."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield from zip(*(column.to_pylist() for column in batch.slice(start, rows).columns))


def word_blocks(docs: DataFrame, split: Callable[[], Callable[[str], list]], block_words: int = BLOCK_WORDS) -> DataFrame:
    """Blocks of the documents' words. ``split`` makes, once per task, the function that splits a text.

    Null texts are empty and stay in their block with no words. Blocks have the same name only if they are equal.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_of = split()
        ids, lengths, parts, numbers, held = [], [], [], _Numbers(), 0

        def row() -> pa.RecordBatch:
            words = pack_words([w if isinstance(w, bytes) else w.encode() for w in numbers])
            packed = pack_numbers(np.concatenate(parts))
            key = xxhash.xxh3_64_intdigest(b"".join((repr(ids).encode(), packed, words))) - (1 << 63)
            return pa.RecordBatch.from_arrays(
                [pa.array([key], pa.int64()), pa.array([ids], pa.list_(pa.int64())),
                 pa.array([lengths], pa.list_(pa.int32())), pa.array([words], pa.binary()),
                 pa.array([packed], pa.binary())], names=["block", "doc_ids", "lengths", "words", "numbers"])

        for doc_id, text in texts_in_parts(batches):
            words = words_of(text or "")
            if held and held + len(words) > block_words:
                yield row()
                ids, lengths, parts, numbers, held = [], [], [], _Numbers(), 0
            ids.append(doc_id)
            lengths.append(len(words))
            parts.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
            held += len(words)
        if ids:
            yield row()

    return docs.select("doc_id", "text").mapInArrow(blocks, SCHEMA)
