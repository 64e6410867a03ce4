"""Time column builders (all in UTC; the session time zone must be UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO dates and timestamps: date, then 'T' or space and HH:MM[:SS[.fraction]], then 'Z' or +HH:MM / -HH:MM.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?\z"
# The same, but the zone is required.
ISO_INSTANT_WITH_ZONE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})\z"
COMPACT_DATE = r"^\d{8}\z"


def _col(c: Column | str) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def parse_iso_instant(c: Column | str, allow_compact: bool = False, require_zone: bool = False) -> Column:
    """ISO date or timestamp text to a timestamp; 'Z' and no zone mean UTC; impossible dates give null.

    Spark's own cast also accepts forms such as '2026' or 'now'; the regular expression guard keeps only
    ISO shapes. ``allow_compact`` also reads 'YYYYMMDD'.
    """
    t = _col(c)
    pattern = ISO_INSTANT_WITH_ZONE if require_zone else ISO_INSTANT
    iso = F.when(t.rlike(pattern), t.try_cast("timestamp"))
    if not allow_compact:
        return iso
    compact = F.when(t.rlike(COMPACT_DATE), F.try_to_timestamp(t, F.lit("yyyyMMdd")))
    return F.coalesce(iso, compact)


def iso_utc_text(c: Column | str) -> Column:
    """'YYYY-MM-DDTHH:MM:SS+00:00', with '.ffffff' before the offset only when microseconds are not zero."""
    t = _col(c)
    whole = F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss'+00:00'")
    fractional = F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")
    return F.when(t.isNull(), F.lit(None).cast("string")).when(
        F.unix_micros(t) % F.lit(1_000_000) != 0, fractional
    ).otherwise(whole)


def iso_micros_text(c: Column | str) -> Column:
    """'YYYY-MM-DDTHH:MM:SS.ffffff+00:00', always with six fraction digits."""
    return F.date_format(_col(c), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")
