"""First row per key and null-last ordering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: list[str], order: list[str], columns: list[str] | None = None) -> DataFrame:
    """One row per key: the row that sorts first by ``order`` (ascending, nulls first), then by ``columns``.

    A grouped ``min`` over a struct led by the ordering columns. Spark
    combines it map-side, so a key holding many rows is never gathered into
    one task the way a window partition would be.
    """
    columns = columns if columns is not None else [c for c in df.columns if c not in keys and c not in order]
    picked = df.groupBy(*keys).agg(F.min(F.struct(*order, *columns)).alias("_first"))
    return picked.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in [*order, *columns]])


def order_nulls_last(df: DataFrame, columns: list[str]) -> DataFrame:
    """Ascending sort with nulls after every value."""
    return df.orderBy(*[F.asc_nulls_last(c) for c in columns])
