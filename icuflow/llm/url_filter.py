"""Rule lists for web addresses, looked up in cascades of Bloom filters instead of joins.

A cascade answers exactly for every key of a known universe. Its first filter
holds the listed keys, the next one the universe's other keys that the first
lets through, the next one the listed keys that the second lets through, and
so on until nothing is let through wrongly. Its size follows the length of the
list, and only the logarithm of the universe's.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Odd multipliers that derive a filter's probe positions from one 64-bit key hash.
PROBE_MULTIPLIER, LEVEL_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


@dataclass(frozen=True)
class Rule:
    """``host`` fits itself and its subdomains; ``path`` fits every path that starts with it."""

    verdict: str
    host: str
    path: str

    @property
    def key(self) -> str:
        return self.host + self.path


class BloomFilter:
    """Bits for 64-bit key hashes at a chosen rate of false positives."""

    def __init__(self, hashes: np.ndarray, false_positive_rate: float, level: int):
        self.probes = max(1, round(-math.log2(false_positive_rate)))
        self.size = max(64, math.ceil(len(hashes) * self.probes / math.log(2)))
        self.level = level
        self.bits = np.zeros(self.size, dtype=bool)
        for positions in self._positions(hashes):
            self.bits[positions] = True

    def _positions(self, hashes: np.ndarray) -> Iterator[np.ndarray]:
        mixed = hashes.astype(np.uint64) * LEVEL_MULTIPLIER + np.uint64(self.level)
        for _ in range(self.probes):
            mixed = (mixed ^ (mixed >> np.uint64(31))) * PROBE_MULTIPLIER
            yield (mixed >> np.uint64(11)) % np.uint64(self.size)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), dtype=bool)
        for positions in self._positions(hashes):
            found &= self.bits[positions]
        return found


def in_cascade(levels: list[BloomFilter], hashes: np.ndarray) -> np.ndarray:
    """Listed keys leave the cascade at an even level (or pass all of an odd number), the others at an odd one."""
    listed = np.zeros(len(hashes), dtype=bool)
    inside = np.arange(len(hashes))
    for depth, level in enumerate(levels):
        passes = level.contains(hashes[inside])
        listed[inside[~passes]] = depth % 2 == 1
        inside = inside[passes]
    listed[inside] = len(levels) % 2 == 1
    return listed


def build_cascade(listed: np.ndarray, universe: DataFrame) -> list[BloomFilter]:
    """Builds the cascade for the ``listed`` hashes over a table of all key hashes (column ``hash``).

    The first filter's rate is set so that about as many other keys pass as are
    listed. Only those come back from the table, so the caller's memory follows
    the list's length.
    """
    if not len(listed):
        return []
    rate = min(0.5, len(listed) / max(1, universe.count()))
    levels = [BloomFilter(listed, rate, 0)]
    first = levels[0]

    def passing(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hashes = batch["hash"].to_numpy()
            yield batch[first.contains(hashes) & ~np.isin(hashes, listed)]

    wrong = universe.mapInPandas(passing, "hash long").distinct().toPandas()["hash"].to_numpy(dtype=np.int64)
    inside, outside = listed, wrong
    while len(outside):
        levels.append(BloomFilter(outside, 0.5, len(levels)))
        inside, outside = outside, inside[levels[-1].contains(inside)]
    return levels


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a web address; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)\A.*?://", ""))
    host = F.coalesce(F.regexp_extract(rest, r"\A[^/?#]*", 0), F.lit(""))
    path = F.coalesce(F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1), F.lit(""))
    return F.translate(host, UPPER, LOWER), path


def judge_addresses(pages: DataFrame, rules: Iterable[Rule], default: str = "allow") -> DataFrame:
    """Judges every page (page_id, url) by the longest rule that fits its address.

    Returns page_id, host, path, rule (host and path of the rule, null if none
    fits) and verdict (the rule's, else ``default``). Null urls and those without
    ``://`` have an empty host and path, which no rule fits. Repeated rows are
    judged alike. Rows without a page_id are left out; other columns are ignored.

    A page's possible keys are its host and parent domains, each with as much
    of the path as some rule has. One cascade holds the keys listed to block,
    another those listed to allow.
    """
    rules = list(rules)
    host, path = address_parts(F.col("url"))
    lengths = sorted({len(rule.path) for rule in rules})
    judged = pages.where("page_id IS NOT NULL").select("page_id", host.alias("host"), path.alias("path"))
    if not rules:
        return judged.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    labels = F.split("host", r"\.")
    parents = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    starts = F.array(*[F.substring("path", 1, n) for n in lengths])
    keys = F.flatten(F.transform(parents, lambda h: F.transform(starts, lambda p: F.concat(h, p))))
    keyed = judged.withColumn("keys", F.when(F.col("host") != "", F.array_distinct(keys)).otherwise(F.array().cast("array<string>")))
    keyed = keyed.withColumn("hashes", F.transform("keys", lambda k: F.xxhash64(k)))

    spark = pages.sparkSession
    universe = keyed.select(F.explode("hashes").alias("hash")).distinct()
    listed = spark.createDataFrame([(r.verdict, r.key) for r in rules], "verdict string, key string")
    hashes = listed.select("verdict", F.xxhash64("key").alias("hash")).toPandas()
    cascades = {verdict: build_cascade(own["hash"].to_numpy(), universe) for verdict, own in hashes.groupby("verdict")}

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = batch["hashes"].map(len).to_numpy()
            row = np.repeat(np.arange(len(batch)), counts)
            flat = np.concatenate([np.zeros(0, np.int64), *batch["hashes"]]).astype(np.int64)
            names = [key for keys in batch["keys"] for key in keys]
            rule, verdict = [None] * len(batch), [default] * len(batch)
            for name, cascade in cascades.items():
                for hit in np.flatnonzero(in_cascade(cascade, flat)):
                    at = row[hit]
                    if rule[at] is None or len(names[hit]) > len(rule[at]):
                        rule[at], verdict[at] = names[hit], name
            yield batch[["page_id", "host", "path"]].assign(rule=rule, verdict=verdict)

    page_id = pages.schema["page_id"].dataType.simpleString()
    return keyed.mapInPandas(judge, f"page_id {page_id}, host string, path string, rule string, verdict string")
