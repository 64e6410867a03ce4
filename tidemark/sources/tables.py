"""Reading the landed and delivered tables of a data folder.

Each table is one Parquet dataset ``<root>/<name>.parquet``. Reads are lazy, so
Catalyst prunes columns and pushes filters (source, entity, is_valid) into the
scan. Timestamps without a zone are read as UTC instants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from tidemark.session import ensure_utc


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    ensure_utc(spark)
    df = spark.read.parquet(table_path(root, name))
    ntz = [f.name for f in df.schema.fields if isinstance(f.dataType, TimestampNTZType)]
    if ntz:
        df = df.select(*[F.col(c).cast("timestamp").alias(c) if c in ntz else F.col(c) for c in df.columns])
    return df


def raw_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_records")


def raw_entity(raw: DataFrame, source: str, entity: str, valid_only: bool = True) -> DataFrame:
    """Rows of one source and entity; valid rows only unless asked otherwise (filters reach the scan)."""
    cond = (F.col("source") == source) & (F.col("entity") == entity)
    if valid_only:
        cond = cond & F.col("is_valid")
    return raw.where(cond)
