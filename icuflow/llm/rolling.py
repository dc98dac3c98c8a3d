"""Hashes of overlapping windows, and anchors: windows that equal passages always select alike."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from icuflow.llm.common import Scratch

MULTIPLIER = 0x9E3779B97F4A7C15
POSITION_BITS = 24
WORD_MULTIPLIER = 0xBF58476D1CE4E5B9
SHORT_BYTES = 8


class Powers:
    """Powers of an odd multiplier and of its inverse, modulo 2**64."""

    def __init__(self, multiplier: int = MULTIPLIER):
        self.factors = (multiplier, pow(multiplier, -1, 1 << 64))
        self.tables = [np.ones(1, np.uint64)] * 2

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.tables[0]) < n:
            size = 1 << n.bit_length()
            steps = [np.full(size, factor, np.uint64) for factor in self.factors]
            for step in steps:
                step[0] = 1
            self.tables = [np.multiply.accumulate(step) for step in steps]
        return self.tables[0][:n], self.tables[1][:n]


def word_hashes(data: bytes, seed: int = 0) -> np.ndarray:
    """64-bit hash of every word, as ``data.split()`` would list them: runs of bytes other than space and 9 to 13.

    Words of up to eight bytes are taken as one number and mixed, all at once;
    longer ones are hashed one by one.
    """
    values = np.frombuffer(data + bytes(SHORT_BYTES), np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = (values[: len(data)] != 32) & ((values[: len(data)] < 9) | (values[: len(data)] > 13))
    edges = np.flatnonzero(np.diff(inside))
    first, end = edges[::2], edges[1::2]
    length = end - first
    eight_bytes = np.ndarray(len(data) + 1, "<u8", values, strides=(1,))[first]
    unused = (8 * (SHORT_BYTES - np.minimum(length, SHORT_BYTES))).astype(np.uint64)
    hashes = mixed(mixed((eight_bytes << unused) ^ np.uint64(seed)) + length.astype(np.uint64))
    for i in np.flatnonzero(length > SHORT_BYTES).tolist():
        hashes[i] = xxhash.xxh3_64_intdigest(data[first[i] : end[i]], seed)
    return hashes


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all others; different numbers stay different."""
    for shift, multiplier in ((30, WORD_MULTIPLIER), (27, 0x94D049BB133111EB)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def window_hashes(values: np.ndarray, width: int, powers: Powers) -> np.ndarray:
    """Hash of every ``width`` consecutive values, in time that does not depend on the width."""
    if len(values) < width:
        return np.zeros(0, np.uint64)
    up, down = powers.upto(len(values))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up, dtype=np.uint64)])
    hashes = (sums[width:] - sums[:-width]) * down[: len(values) - width + 1]
    return hashes ^ (hashes >> np.uint64(32))


def anchor_of_windows(hashes: np.ndarray, span: int) -> np.ndarray:
    """For every ``span`` consecutive hashes, the position of the least one (the first of equals)."""
    windows = len(hashes) - span + 1
    if windows <= 0:
        return np.zeros(0, np.int64)
    chunk = (1 << POSITION_BITS) - span
    if windows > chunk:
        starts = range(0, windows, chunk)
        return np.concatenate([s + anchor_of_windows(hashes[s : s + chunk + span - 1], span) for s in starts])
    mask = np.uint64((1 << POSITION_BITS) - 1)
    least = (hashes * np.uint64(MULTIPLIER)) & ~mask | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:windows], least[span - width :][:windows])
    return (least & mask).astype(np.int64)


def recurring_anchors(docs: DataFrame, anchors_of: Callable[[], Callable[[str], np.ndarray]], scratch: Scratch) -> DataFrame:
    """Documents (doc_id, text) that share anchors with others, or within themselves: rows (doc_id, anchors array<long>).

    ``anchors_of`` is called once in each task and returns the function that
    lists a text's anchor hashes.
    """

    def list_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchors = anchors_of()
        for batch in batches:
            found = [np.unique(anchors(text), return_counts=True) for text in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": np.repeat(batch["doc_id"].to_numpy(), [len(a) for a, _ in found]),
                    "anchor": np.concatenate([np.zeros(0, np.uint64), *(a for a, _ in found)]).astype(np.uint64).view(np.int64),
                    "times": np.concatenate([np.zeros(0, np.int64), *(n for _, n in found)]).astype(np.int32),
                }
            )

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    listed = docs.mapInPandas(list_anchors, f"doc_id {doc_id}, anchor long, times int")
    listed = scratch.store(listed, "anchors")
    recurring = listed.groupBy("anchor").agg(F.sum("times").alias("times")).where("times > 1").select("anchor")
    by_doc = listed.join(recurring, "anchor").groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))
    by_doc = scratch.store(by_doc, "recurring-anchors", large=True)
    scratch.drop("anchors")
    return by_doc
