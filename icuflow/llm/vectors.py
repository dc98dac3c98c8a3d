"""Helpers for tables of embedding vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """True for a vector whose entries are all there and finite; false for a null one."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return F.coalesce(finite, F.lit(False))


def most_common_length(vectors: DataFrame, vector: str) -> int:
    """The number of entries that most vectors have, the larger one of equals; 0 for an empty table."""
    lengths = vectors.groupBy(F.size(vector).alias("length")).count()
    first = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return first["length"] if first else 0


def summed_matrix(rows: DataFrame, of_batch: Callable[[pd.DataFrame], np.ndarray], shape: tuple[int, int], kind: str = "double") -> np.ndarray:
    """Sum over all rows of the matrices that ``of_batch`` makes of their batches.

    Every task adds up its own matrix. Spark adds their entries, so the driver
    gets one matrix of the given shape, however many tasks there are.
    """

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum((of_batch(batch) for batch in batches if len(batch)), np.zeros(shape, "int64" if kind == "long" else "float64"))
        yield pd.DataFrame({"place": np.arange(total.size), "value": total.ravel()})

    entries = rows.mapInPandas(add, f"place int, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    found = np.zeros(shape, "int64" if kind == "long" else "float64")
    for place, value in entries.collect():
        found.flat[place] = value
    return found
