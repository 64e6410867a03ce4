"""JSON column builders.

Payloads arrive as JSON text. They are parsed once into ``VARIANT`` and
fields are read from the variant, which keeps number digits exact (a double
round trip would not). The canonical form used for content hashes follows
Python's JSON writer (sorted keys, compact separators, shortest round-trip
floats), which Spark's own ``to_json`` does not reproduce for floats, so that
one step runs as an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import hashlib
import json as _json
import sys
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType
from pyspark import cloudpickle

# The Arrow-batched helpers below travel to the executors by value, so the workers need only the standard
# library, not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def parse(text: Column | str) -> Column:
    """Text to VARIANT; null when the text is not valid JSON."""
    return F.try_parse_json(text if isinstance(text, Column) else F.col(text))


def kind(v: Column) -> Column:
    """Upper-case JSON kind of a variant: OBJECT, ARRAY, STRING, NUMBER, BOOLEAN, NULL; SQL null when absent."""
    t = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(t.startswith("OBJECT"), F.lit("OBJECT"))
        .when(t.startswith("ARRAY"), F.lit("ARRAY"))
        .when(t == "STRING", F.lit("STRING"))
        .when(t == "BOOLEAN", F.lit("BOOLEAN"))
        .when(t == "VOID", F.lit("NULL"))
        .otherwise(F.lit("NUMBER"))
    )


def path_of(key: str) -> str:
    """A variant path selecting one top-level key, quoted so any key text works."""
    escaped = key.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def get(v: Column, key_or_path: str) -> Column:
    """The variant at a key (or a ``$``-path); SQL null when missing."""
    path = key_or_path if key_or_path.startswith("$") else path_of(key_or_path)
    return F.try_variant_get(v, path, "variant")


def text(v: Column, key_or_path: str) -> Column:
    """Field as text like PostgreSQL ``->>``: strings unquoted, numbers as written, objects as JSON."""
    path = key_or_path if key_or_path.startswith("$") else path_of(key_or_path)
    return F.try_variant_get(v, path, "string")


def blank_to_null(c: Column) -> Column:
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def typed(v: Column, key_or_path: str, dtype: str) -> Column:
    """Field text, empty text to null, then cast; text that does not convert gives null."""
    t = blank_to_null(text(v, key_or_path))
    if dtype == "string":
        return t
    if dtype in ("int", "bigint"):
        # integers only: '30' converts, '30.5' does not
        return F.when(t.rlike(r"^\s*[+-]?\d+\s*$"), t.try_cast(dtype))
    return t.try_cast(dtype)


def json_text(v: Column, key_or_path: str) -> Column:
    """Sub-document as compact JSON text; SQL null when missing or JSON null."""
    sub = get(v, key_or_path)
    return F.when(kind(sub).isin("NULL") | sub.isNull(), F.lit(None).cast("string")).otherwise(F.to_json(sub))


def lower_escapes(json: Column) -> Column:
    """JSON text with the escapes of control characters in lower case, as in the canonical form.

    Few texts have such an escape, and only those are searched for each of them.
    """
    lower = json
    for code in (0x0B, 0x0E, 0x0F, *range(0x1A, 0x20)):
        lower = F.regexp_replace(lower, rf"(?<!\\)((?:\\\\)*)\\u{code:04X}", rf"$1\\u{code:04x}")
    return F.when(json.contains(r"\u00"), lower).otherwise(json)


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def _not_json(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _canonical_writer(only_objects: bool = False) -> Callable[[str | None], bytes | None]:
    """A function that gives the canonical JSON of a text in UTF-8, a lone surrogate as its escape.

    It gives null when the text is not JSON or nests too deep. One reader and one writer serve all texts of a batch.
    """
    read = _json.JSONDecoder(parse_constant=_not_json).decode
    write = _json.JSONEncoder(sort_keys=True, separators=(",", ":"), ensure_ascii=False).encode

    def canonical(value: str | None) -> bytes | None:
        if value is None:
            return None
        try:
            parsed = read(value)
            if only_objects and not isinstance(parsed, dict):
                return None
            return write(parsed).encode("utf-8", "backslashreplace")
        except (ValueError, RecursionError):
            return None

    return canonical


@pandas_udf(StringType())
def canonical_json(texts: pd.Series) -> pd.Series:
    """Canonical JSON text of any JSON value; null when the text is not JSON."""
    written = map(_canonical_writer(), texts)
    return pd.Series([None if c is None else c.decode() for c in written], dtype=object)


@pandas_udf(StringType())
def object_sha256(texts: pd.Series) -> pd.Series:
    """Lower-case hex SHA-256 of the canonical JSON of a JSON object; null for anything else."""
    written = map(_canonical_writer(only_objects=True), texts)
    return pd.Series([None if c is None else hashlib.sha256(c).hexdigest() for c in written], dtype=object)


def payload_hash(payload: Column | str) -> Column:
    """Content hash of a JSON-object payload, independent of key order and spacing; ``1`` differs from ``"1"``."""
    return object_sha256(payload if isinstance(payload, Column) else F.col(payload))
