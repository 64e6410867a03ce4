"""Newest row per grain.

Implemented as a grouped aggregate (``max_by`` over a struct ordering key)
rather than ``row_number()`` over a window: the aggregate combines on the map
side, so a hot key (one market can be a large share of all rows) is reduced in
every input partition before the shuffle instead of landing whole in one task.
Null key values form one group, as in ``GROUP BY``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_grain(df: DataFrame, grain: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``grain`` tuple: the row with the greatest ``order`` tuple (all descending).

    ``order`` must end in a unique column (the raw id) so the choice is deterministic.
    """
    others = [c for c in df.columns if c not in grain]
    key: Column = F.struct(*[F.col(c) for c in order])
    row: Column = F.struct(*[F.col(c) for c in others])
    picked = df.groupBy(*grain).agg(F.max_by(row, key).alias("_row"))
    return picked.select(*grain, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)
