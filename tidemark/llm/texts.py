"""Column functions that run a small helper over whole texts, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_type

LOWER_ASCII = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def text_function(make: Callable[[], Callable[[str], tuple]], schema: str) -> Callable[[Column], Column]:
    """A column function over a text column that returns a struct with the fields of ``schema``.

    ``make`` runs once per task and returns the function of one text; a null text reaches it as an empty
    one. Only one Arrow batch of texts is in memory at a time.
    """
    struct = StructType.fromDDL(schema)
    arrow_fields = [pa.field(f.name, to_arrow_type(f.dataType)) for f in struct.fields]

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        of_text = make()
        for batch in batches:
            rows = [of_text(text or "") for text in batch.to_pylist()]
            columns = list(zip(*rows)) if rows else [[] for _ in arrow_fields]
            yield pa.StructArray.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, arrow_fields)], fields=arrow_fields)

    apply.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(apply, struct)


def with_text_fields(docs: DataFrame, function: Callable[[Column], Column], *keep: str) -> DataFrame:
    """``doc_id`` and the fields that ``function`` finds in ``text``; other columns of ``docs`` are not read."""
    return docs.select("doc_id", *keep, function(F.col("text")).alias("found")).select("doc_id", *keep, "found.*")
