"""Content keys and duplicate removal for flat sensor rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorium.schema import FLAT_COLUMNS


def content_key(cols: list[str] | None = None) -> Column:
    """SHA-256 hex of the JSON array of the row's values.

    The JSON array encoding is injective (every value is quoted and escaped, nulls
    stay explicit), so equal rows get equal keys and different rows different keys,
    in every session. A time column can be added to ``cols`` to keep every
    occurrence of a reading instead of one per content.
    """
    cols = cols or FLAT_COLUMNS
    return F.sha2(F.to_json(F.array(*[F.col(c) for c in cols])), 256)


def with_content_key(df: DataFrame, cols: list[str] | None = None, name: str = "key") -> DataFrame:
    """Add the content key column."""
    return df.withColumn(name, content_key(cols))


def dedup_rows(df: DataFrame, by: list[str] | None = None) -> DataFrame:
    """One row per distinct value of ``by`` (default: generation and the 22 columns).

    Exact text comparison: case, white space and Unicode matter.
    """
    by = by or (["generation"] + FLAT_COLUMNS)
    return df.select(*by).distinct()
