"""Byte-level BPE encoding and decoding of whole texts.

Texts are split into pre-tokens and gathered in blocks that note for each position the number of its word. The distinct
words of all blocks are shuffled so that equal words meet and are encoded once; their token ids go back to
the blocks, where each document is put together again by position. Decoding looks every id up in the vocabulary's
table of token bytes, which has a fixed size.

Null and empty texts have no tokens. Strings that look like special tokens are ordinary text.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.word_blocks import pack_numbers, pack_words, unpack_numbers, unpack_words, word_blocks

PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Letters, numbers and white space up to U+017F. Most texts in Latin script have no others, and splitting by plain
# character sets takes half the time of splitting by Unicode properties.
LATIN_LETTERS = "A-Za-zªµºÀ-ÖØ-öø-ſ"
LATIN_NUMBERS = "0-9²³¹¼-¾"
LATIN_SPACES = r"\t-\r \x85\xa0"
BEYOND_LATIN = r"[^\x00-\u017F\u2010-\u2027\u20AC]"  # dashes, quotation marks and the euro sign are no letters either
BLOCK_WORDS = 1_000_000
REMEMBERED = 1_000_000


def pre_token_splitter() -> Callable[[str], list[str]]:
    """A function from a text to its pre-tokens, the matches of ``PRE_TOKENS``."""
    general, beyond = regex.compile(PRE_TOKENS).findall, re.compile(BEYOND_LATIN).search
    letters, numbers, spaces = LATIN_LETTERS, LATIN_NUMBERS, LATIN_SPACES
    latin = re.compile(rf" ?[{letters}]+| ?[{numbers}]+|'(?:[stmd]|re|ve|ll)| ?[^{spaces}{letters}{numbers}]+"
                       rf"|[{spaces}]+(?![^{spaces}])|[{spaces}]+").findall
    return lambda text: general(text) if beyond(text) else latin(text)


@lru_cache(maxsize=1)
def _ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


@lru_cache(maxsize=1)
def _encoding(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=PRE_TOKENS, mergeable_ranks=_ranks(path), special_tokens={})


def encode(docs: DataFrame, ranks: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every document. ``ranks`` is a rank file present on every machine.

    The blocks are made from ``docs`` twice, so ``docs`` must give the same rows in the same order again, as a scan
    of files does; a difference raises an error.
    """
    blocks = word_blocks(docs, pre_token_splitter, BLOCK_WORDS)
    shares = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    words = blocks.select("block", "words").mapInArrow(
        _deal_words(shares), "block long, share int, numbers binary, words binary")
    encoded = words.repartition("share").mapInArrow(
        _encode_words(ranks), "block long, numbers binary, sizes binary, ids binary")
    return (blocks.drop("words").groupBy("block").cogroup(encoded.groupBy("block"))
            .applyInArrow(_reassemble, "doc_id long, ids array<int>"))


def _deal_words(shares: int):
    """Equal words of all blocks go to the same share. A row holds those of one block, with their numbers there."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, packed in zip(*(c.to_pylist() for c in batch.columns)):
                words = unpack_words(packed)
                share = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % shares
                order = np.argsort(share, kind="stable")
                found, starts = np.unique(share[order], return_index=True)
                groups = np.split(order, starts[1:]) if len(found) else []
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block] * len(found), pa.int64()), pa.array(found, pa.int32()),
                     pa.array([pack_numbers(g) for g in groups], pa.binary()),
                     pa.array([pack_words([words[i] for i in g]) for g in groups], pa.binary())],
                    names=["block", "share", "numbers", "words"])

    return deal


class _WordIds(dict):
    """Token ids by word; a word is encoded when it is first asked for. Past ``REMEMBERED`` words it starts anew."""

    def __init__(self, encoding: tiktoken.Encoding):
        super().__init__()
        self.encoding = encoding

    def __missing__(self, word: bytes) -> list[int]:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[word] = self.encoding.encode_ordinary(word.decode())
        return ids


def _encode_words(ranks: str):
    """Replaces the words of each row by the number of ids of each word, and all their ids."""
    def encode_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = _WordIds(_encoding(ranks))
        for batch in batches:
            for row in batch.to_pylist():
                ids = [ids_of[word] for word in unpack_words(row["words"])]
                sizes = np.fromiter(map(len, ids), np.int32, len(ids))
                flat = np.fromiter(chain.from_iterable(ids), np.int32, sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["block"]], pa.int64()), *(pa.array([x], pa.binary()) for x in
                                                             (row["numbers"], pack_numbers(sizes), pack_numbers(flat)))],
                    names=["block", "numbers", "sizes", "ids"])

    return encode_rows


def _reassemble(block: pa.Table, words: pa.Table) -> pa.Table:
    """The documents of a block, each position replaced by the ids of its word."""
    numbers, sizes, flat = (np.concatenate([np.empty(0, np.int32), *map(unpack_numbers, words.column(c).to_pylist())])
                            for c in ("numbers", "sizes", "ids"))
    start, size = np.zeros(len(numbers), np.int64), np.zeros(len(numbers), np.int64)
    start[numbers], size[numbers] = np.cumsum(sizes) - sizes, sizes
    tables = []
    for row in block.to_pylist():
        at = unpack_numbers(row["numbers"])
        if len(at) and at.max() >= len(numbers):
            raise ValueError("the documents changed between two reads")
        stops = np.cumsum(row["lengths"])
        for first in range(0, len(stops), 200):
            ends = stops[first:first + 200]
            begin = int(ends[0]) - row["lengths"][first]
            own = at[begin:ends[-1]]
            token_ends = np.concatenate([[0], np.cumsum(size[own])])
            ids = flat[np.repeat(start[own] - token_ends[:-1], size[own]) + np.arange(token_ends[-1])]
            offsets = token_ends[np.concatenate([[0], ends - begin])].astype(np.int32)
            tables.append(pa.table({"doc_id": pa.array(row["doc_ids"][first:first + 200], pa.int64()),
                                    "ids": pa.ListArray.from_arrays(offsets, pa.array(ids))}))
    return pa.concat_tables(tables) if tables else pa.table({"doc_id": pa.array([], pa.int64()),
                                                             "ids": pa.array([], pa.list_(pa.int32()))})


def decode(ids: Column, ranks: str) -> Column:
    """The bytes that an array of token ids stands for. An id that the vocabulary lacks raises an error."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        by_rank = sorted(_ranks(ranks).items(), key=lambda x: x[1])
        token_bytes = pa.array([token for token, _ in by_rank], pa.binary())

        def joined(lists: pa.Array) -> pa.Array:
            found = token_bytes.take(lists.flatten())
            ends = np.frombuffer(found.buffers()[1], np.int32)[:len(found) + 1]
            at = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            return pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(ends[at].copy()), found.buffers()[2]])

        for batch in batches:
            parts = [joined(batch.slice(start, 500)) for start in range(0, len(batch), 500)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.binary())

    apply.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(apply, "binary")(ids)


def round_trip(docs: DataFrame, ranks: str) -> DataFrame:
    """Per document: its number of tokens, a digest of its ids in decimal, and a digest of the decoded bytes."""
    return encode(docs, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), ranks), 256).alias("decoded_sha256"))
