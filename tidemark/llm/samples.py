"""Bounded, repeatable samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to, from the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def sample_per_label(labelled: DataFrame, label: str, size: int) -> DataFrame:
    """About ``size`` rows of each value of ``label``, all rows where there are fewer.

    Rows are chosen by a hash of ``doc_id``, so the same table gives the same sample, and without sorting it. The
    counts come from a scan of the label column alone.
    """
    counts = {r[label]: r["count"] for r in labelled.groupBy(label).count().collect()}
    if not counts:
        return labelled.limit(0)
    shares = {value: min(1.0, size / n) for value, n in counts.items()}
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003.0
    # The first condition needs the id alone: where a join brought the labels, it thins the texts before their shuffle.
    return labelled.where((chance < max(shares.values())) & (chance < F.element_at(share, F.col(label))))
