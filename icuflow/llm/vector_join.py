"""Near-duplicate embeddings through an epsilon grid order join.

Unit vectors with a cosine of at least the threshold lie within a distance
epsilon of each other. The vectors are sorted by the grid cells of width
epsilon that they fall into along the leading principal directions, and the
sequence is cut into intervals. Pairs of intervals are joined recursively:
where two parts of the sequence are provably further apart than epsilon, none
of their vectors are compared; the rest is compared by matrix products.
Links are counted and connected where they are found and never listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from icuflow.llm.common import Scratch, linked_groups
from icuflow.llm.vectors import is_finite, most_common_length, summed_matrix

THRESHOLD = 0.9
GRID_DIRECTIONS = 8
#: Vectors in one interval. Every vector travels once for each interval near its own.
INTERVAL = 8192
#: Vectors on either side of one matrix product.
BLOCK = 1024
#: Distances are rounded; parts of the sequence count as distant only beyond this.
ROUNDING = 1e-6
#: Narrowest grid cells, for thresholds close to one.
LEAST_WIDTH = 0.01


def unit_vectors(vectors: pd.Series) -> np.ndarray:
    """Vectors with equally many entries, scaled to length one in double precision."""
    values = np.stack(list(vectors)).astype(np.float64)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def principal_directions(vectors: DataFrame, length: int) -> np.ndarray:
    """Orthonormal directions, as columns, in which the unit vectors vary most."""

    def products(batch: pd.DataFrame) -> np.ndarray:
        values = np.hstack([unit_vectors(batch["vector"]), np.ones((len(batch), 1))])
        return values.T @ values

    sums = summed_matrix(vectors.where(F.size("vector") == length), products, (length + 1, length + 1))
    mean = sums[-1, :-1] / max(sums[-1, -1], 1)
    variance = sums[:-1, :-1] / max(sums[-1, -1], 1) - np.outer(mean, mean)
    return np.linalg.eigh(variance)[1][:, ::-1][:, :GRID_DIRECTIONS]


def by_length(vectors: pd.Series) -> Iterator[np.ndarray]:
    """Rows of the vectors with the same number of entries, for each such number."""
    lengths = vectors.map(len).to_numpy()
    for length in np.unique(lengths):
        yield np.flatnonzero(lengths == length)


def places(units: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Coordinates along the grid's directions; vectors of another length take their own first entries."""
    along = units @ directions if units.shape[1] == len(directions) else units[:, :GRID_DIRECTIONS]
    return np.pad(along, ((0, 0), (0, GRID_DIRECTIONS - along.shape[1])))


class Links:
    """Counts the links of vectors and connects them, without keeping the links."""

    def __init__(self, copies: np.ndarray):
        self.copies = copies
        self.counts = np.zeros(len(copies))
        self.part = np.arange(len(copies))

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        for one, other in ((a, b), (b, a)):
            self.counts += np.bincount(one, weights=self.copies[other], minlength=len(self.counts))
        while True:
            of_a, of_b = self.part[a], self.part[b]
            apart = of_a != of_b
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            np.minimum.at(self.part, np.maximum(of_a, of_b)[apart], np.minimum(of_a, of_b)[apart])
            while (self.part != self.part[self.part]).any():
                self.part = self.part[self.part]


def near_blocks(at: np.ndarray, first: slice, second: slice, epsilon: float) -> Iterator[tuple[slice, slice]]:
    """Pairs of short parts of the two sequences, without those that are provably further apart than epsilon."""
    a, b = at[first], at[second]
    gap = np.maximum(0, np.maximum(a.min(axis=0) - b.max(axis=0), b.min(axis=0) - a.max(axis=0)))
    if gap @ gap > epsilon**2 + ROUNDING:
        return
    if max(len(a), len(b)) <= BLOCK:
        yield first, second
    elif first == second:
        middle = (first.start + first.stop) // 2
        low, high = slice(first.start, middle), slice(middle, first.stop)
        for pair in ((low, low), (low, high), (high, high)):
            yield from near_blocks(at, *pair, epsilon)
    else:
        longer, other = (first, second) if len(a) >= len(b) else (second, first)
        middle = (longer.start + longer.stop) // 2
        for half in (slice(longer.start, middle), slice(middle, longer.stop)):
            yield from near_blocks(at, half, other, epsilon)


def runs_of_equal_length(vectors: pd.Series, start: int) -> Iterator[slice]:
    """Parts of a sequence of vectors that have the same number of entries."""
    lengths = vectors.map(len).to_numpy()
    edges = [0, *(np.flatnonzero(np.diff(lengths)) + 1), len(lengths)]
    for low, high in zip(edges, edges[1:]):
        if high > low:
            yield slice(start + low, start + high)


def join_intervals(members: pd.DataFrame, directions: np.ndarray, threshold: float, epsilon: float) -> pd.DataFrame:
    """Links of one interval with itself or with another: for each linked vector its number of links and one it is connected to."""
    members = members.sort_values("position", ignore_index=True)
    links = Links(members["copies"].to_numpy())
    one = members["interval"] == members["first"]
    inside = members["first"].iat[0] == members["second"].iat[0]
    seconds = members["vector"] if inside else members["vector"][~one]
    for first in runs_of_equal_length(members["vector"][one], 0):
        for second in runs_of_equal_length(seconds, len(members) - len(seconds)):
            if len(members["vector"][first.start]) != len(members["vector"][second.start]) or (inside and first != second):
                continue
            rows = np.r_[first] if inside else np.r_[first, second]
            units = np.zeros((len(members), len(members["vector"][first.start])))
            units[rows] = unit_vectors(members["vector"][rows])
            at = places(units, directions)
            for a, b in near_blocks(at, first, second, epsilon):
                similar = units[a] @ units[b].T >= threshold
                if a == b:
                    similar = np.triu(similar, 1)
                if similar.any():
                    i, j = np.nonzero(similar)
                    links.add(i + a.start, j + b.start)
    linked = links.counts > 0
    position = members["position"].to_numpy()
    return pd.DataFrame({"a": position[linked], "b": position[links.part[linked]], "links": links.counts[linked].astype(np.int64)})


def in_grid_order(vectors: DataFrame, directions: np.ndarray, epsilon: float, scratch: Scratch) -> DataFrame:
    """Adds to distinct vectors their coordinates ``at``, and their ``position`` and ``interval`` in the sequence."""

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = np.zeros((len(batch), GRID_DIRECTIONS))
            for rows in by_length(batch["vector"]):
                at[rows] = places(unit_vectors(batch["vector"].iloc[rows]), directions)
            yield batch.assign(at=list(at), cells=list(np.floor(at / epsilon).astype(np.int32)))

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    located = vectors.mapInPandas(locate, f"{fields}, at array<double>, cells array<int>")
    located = located.orderBy(F.size("vector"), "cells", "low").withColumn("_row", F.monotonically_increasing_id())
    located = scratch.store(located, "ordered")
    # Row numbers increase within each task and from task to task; counting the rows of each closes the gaps.
    task, within = F.shiftright("_row", 33), F.col("_row").bitwiseAND((1 << 33) - 1)
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = located.groupBy(task.alias("_task")).count().select("_task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    located = located.withColumn("_task", task).join(starts, "_task").withColumn("position", F.col("_start") + within)
    located = located.withColumn("interval", F.floor(F.col("position") / INTERVAL)).drop("_row", "_task", "_start", "cells")
    return scratch.store(located, "sequence")


def near_intervals(sequence: DataFrame, epsilon: float) -> DataFrame:
    """Pairs (first, second) of intervals that are not provably further apart than epsilon, each with itself included."""
    axes = range(GRID_DIRECTIONS)
    low = F.array(*[F.min(F.get("at", F.lit(k))) for k in axes]).alias("low")
    high = F.array(*[F.max(F.get("at", F.lit(k))) for k in axes]).alias("high")
    boxes = sequence.groupBy("interval").agg(low, high)
    cell = [F.floor(F.col(side)[0] / (2 * epsilon)).cast("int") for side in ("low", "high")]
    # Along the first direction, intervals near each other share a wide cell, or have neighbouring ones.
    one = boxes.select(F.col("interval").alias("first"), F.col("low").alias("l1"), F.col("high").alias("h1"), F.explode(F.sequence(cell[0] - 1, cell[1] + 1)).alias("cell"))
    two = boxes.select(F.col("interval").alias("second"), F.col("low").alias("l2"), F.col("high").alias("h2"), F.explode(F.sequence(*cell)).alias("cell"))
    gaps = [F.greatest(F.lit(0.0), F.col("l1")[k] - F.col("h2")[k], F.col("l2")[k] - F.col("h1")[k]) for k in axes]
    near = sum((gap * gap for gap in gaps), F.lit(0.0)) <= epsilon**2 + ROUNDING
    return one.join(two, "cell").where((F.col("first") <= F.col("second")) & near).select("first", "second").distinct()


def similar_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Links vectors (vec_id, embedding) whose cosine, in double precision, is at least ``threshold``.

    Returns vec_id, n_links (other rows linked directly) and component_id, the
    smallest vec_id that links lead to, the row's own included. A vector that is
    null, empty or zero, or has a null or non-finite entry, links with nothing;
    vectors of different lengths never link. Equal vectors link, and are compared
    with the others once. Rows that repeat a vec_id count each by their own vector;
    rows without one are left out. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie above 0 and up to 1")
    scratch = Scratch(vectors.sparkSession, "vectors")
    epsilon = max(float(np.sqrt(2 - 2 * threshold)), LEAST_WIDTH)
    comparable = is_finite("embedding") & F.exists("embedding", lambda c: c != 0)
    rows = vectors.where("vec_id IS NOT NULL").select("vec_id", F.when(comparable, F.col("embedding")).alias("vector"))
    distinct = rows.where("vector IS NOT NULL").groupBy("vector").agg(F.min("vec_id").alias("low"), F.count(F.lit(1)).alias("copies"))
    distinct = scratch.store(distinct, "distinct")

    directions = principal_directions(distinct, most_common_length(distinct, "vector"))
    sequence = in_grid_order(distinct, directions, epsilon, scratch)
    pairs = near_intervals(sequence, epsilon)
    sides = pairs.select("first", "second", F.explode(F.array_distinct(F.array("first", "second"))).alias("interval"))
    members = sequence.select("interval", "position", "copies", "vector").join(sides, "interval")
    links = members.groupBy("first", "second").applyInPandas(
        lambda group: join_intervals(group, directions, threshold, epsilon), "a long, b long, links long"
    )
    links = scratch.store(links, "links")

    counts = links.groupBy(F.col("a").alias("position")).agg(F.sum("links").alias("links"))
    roots = linked_groups(links.select("a", "b"), scratch, "vectors").withColumnRenamed("node", "position")
    linked = sequence.select("position", "vector", "low", "copies").join(counts, "position", "left").join(roots, "position", "left")
    linked = scratch.store(linked.withColumn("root", F.coalesce("root", "position")), "linked")
    lowest = linked.groupBy("root").agg(F.min("low").alias("component_id"))
    found = linked.join(lowest, "root").select("vector", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return rows.join(found, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
