"""Whitening of embedding vectors: uncorrelated components of equal variance.

Entries are rounded down to whole steps, so that equal vectors can be grouped
and sums are exact. Each distinct vector is fitted and whitened once, weighted
by its number of copies, and the result is joined back to the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from icuflow.llm.common import Scratch
from icuflow.llm.vectors import is_finite, most_common_length, summed_matrix

COMPONENTS = 32
#: Steps from zero that an entry may have; beyond, sums could leave the range of 64-bit integers.
LARGEST_STEPS = 2**31


def in_steps(vector: str, steps: int, offset: int = 0) -> Column:
    """The vector's entries as whole numbers of 1/``steps``, rounded down, plus ``offset``; null if it has no such form."""
    scaled = F.transform(vector, lambda c: c.cast("double") * steps)
    fits = is_finite(vector) & F.forall(scaled, lambda c: F.abs(c) < LARGEST_STEPS)
    return F.when(fits, F.transform(scaled, lambda c: F.floor(c).cast("long") + offset))


def stacked(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy())


def square_sums(deviations: np.ndarray) -> list[int | None]:
    """Exact sum of squares of each row of whole numbers; none where it leaves the range of 64-bit integers."""
    largest = int(np.abs(deviations).max(initial=0))
    if largest**2 * deviations.shape[1] < 2**63:
        return (deviations**2).sum(axis=1).tolist()
    sums = (deviations.astype(object) ** 2).sum(axis=1)
    return [s if s < 2**63 else None for s in sums]


def whiten(vectors: DataFrame, components: int = COMPONENTS, count_copies: bool = True) -> DataFrame:
    """Whitens vectors (vec_id, x array<long>) over their leading principal components.

    Returns a row for each vector and component: vec_id, component (from 1, by
    falling variance), n (vectors in the fit), deviation (exact sum over entries
    of (n * x - their sum) squared; null beyond 64 bits), whitened, explained
    (the component's share of the variance) and identity_error (the largest
    difference between the whitened vectors' covariance and the identity).

    With ``count_copies`` every row counts in the fit, otherwise every distinct
    vector once. Rows with a null vector, and those whose vector is not of the
    most common length, are left out. A component without variance has a null
    whitened value and takes no part in identity_error. Rows may repeat or lack
    a vec_id. Other columns are ignored; an empty table gives an empty result.
    """
    scratch = Scratch(vectors.sparkSession, "whitening")
    rows = vectors.select("vec_id", "x").where("x IS NOT NULL")
    length = most_common_length(rows, "x")
    rows = rows.where(F.size("x") == length)
    distinct = rows.groupBy("x").agg(F.count(F.lit(1)).alias("copies"))
    distinct = scratch.store(distinct.withColumn("weight", F.col("copies") if count_copies else F.lit(1).cast("long")), "distinct")

    n = distinct.agg(F.sum("weight")).first()[0] or 0
    sums = summed_matrix(distinct, lambda b: b["weight"].to_numpy()[None] @ stacked(b["x"]), (1, length), "long")[0]

    def centred(batch: pd.DataFrame) -> np.ndarray:
        return (n * stacked(batch["x"]) - sums) / n

    def products(values: np.ndarray, weights: pd.Series) -> np.ndarray:
        return (values * weights.to_numpy()[:, None]).T @ values

    variance = summed_matrix(distinct, lambda b: products(centred(b), b["weight"]), (length, length)) / max(n, 1)
    size, direction = (part[..., ::-1][..., :components] for part in np.linalg.eigh(variance))
    total = float(np.trace(variance))
    varies = size > total * length * np.finfo(float).eps
    scaled = direction[:, varies] / np.sqrt(size[varies])

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            deviation = pd.Series(square_sums(n * stacked(batch["x"]) - sums), dtype="Int64") if len(batch) else []
            values = list(centred(batch) @ scaled) if len(batch) else []
            yield pd.DataFrame({"x": batch["x"], "weight": batch["weight"], "deviation": deviation, "whitened": values})

    whitened = distinct.mapInPandas(project, "x array<long>, weight long, deviation long, whitened array<double>")
    whitened = scratch.store(whitened, "whitened")
    kept = int(varies.sum())
    identity = summed_matrix(whitened, lambda b: products(stacked(b["whitened"]), b["weight"]), (kept, kept)) / max(n, 1)
    error = float(np.abs(identity - np.eye(kept)).max(initial=0))

    explained = F.array(*[F.lit(float(s / total) if v else 0.0) for s, v in zip(size, varies)]).cast("array<double>")
    # Without variance, a component comes last and has no place in the whitened vector.
    listed = rows.join(whitened.drop("weight"), "x").select("vec_id", "deviation", "whitened", F.posexplode(explained).alias("at", "explained"))
    return listed.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
        F.get("whitened", F.col("at")).alias("whitened"), "explained", F.lit(error).alias("identity_error"),
    )
