"""Hashed surrogate keys and audit columns of the star schema."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def surrogate_key(col: Column) -> Column:
    """Lower-case hex SHA-256 of the decimal text of an id (null stays null)."""
    return F.sha2(col.cast("string"), 256)


def component_key(itemid: Column, component: Column) -> Column:
    """Hex SHA-256 of '<itemid>|<component>', with a null component as ''."""
    return F.sha2(F.concat(itemid.cast("string"), F.lit("|"), F.coalesce(component, F.lit(""))), 256)


def run_time() -> dt.datetime:
    """One as-of instant for a whole run, taken once on the driver."""
    return dt.datetime.now(dt.timezone.utc)


def with_audit_times(df: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Adds created_at and updated_at, both equal to the run's as-of time."""
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    stamp = F.lit(as_of).cast("timestamp")
    return df.withColumn("created_at", stamp).withColumn("updated_at", stamp)
