"""Shards of near-equal byte size that keep equal texts together.

Groups are placed by the longest-processing-time rule: largest first, each on
the shard with the least load. Only groups large enough to matter alone are
placed one by one; the many small ones first join fixed hash units, which are
then placed by the same rule. The heap therefore holds a bounded number of
items, whatever the corpus size.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from icuflow.llm.common import Scratch, number_within, text_of

ROW_OVERHEAD_BYTES = 16
UNITS_PER_SHARD = 400


def least_loaded_shards(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """Places items by size, largest first, each on the least-loaded shard; ties go to the lowest item and shard."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for item, size in sorted(sizes.items(), key=lambda entry: (-entry[1], entry[0])):
        load, shard = heapq.heappop(loads)
        placed[item] = shard
        heapq.heappush(loads, (load + size, shard))
    return placed


def shard_documents(docs: DataFrame, shards: int, units_per_shard: int = UNITS_PER_SHARD) -> DataFrame:
    """Assigns every document (doc_id, text) to a shard, equal texts to the same one.

    Returns doc_id, size (UTF-8 bytes plus a fixed overhead a row), text_crc32,
    shard and slot (gapless from 0 in each shard). Shard sizes differ by about
    one hash unit at most, unless a single group of equal texts exceeds an even
    share; it stays whole. Null texts count as empty, rows that repeat an id are
    placed like any other row, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "shards")
    units = shards * units_per_shard
    rows = docs.select(
        "doc_id",
        (F.octet_length(text_of("text")) + ROW_OVERHEAD_BYTES).cast("long").alias("size"),
        F.crc32(text_of("text").cast("binary")).alias("text_crc32"),
        F.unhex(F.md5(text_of("text").cast("binary"))).alias("content"),
    )
    rows = scratch.store(rows, "rows")
    groups = scratch.store(rows.groupBy("content").agg(F.sum("size").alias("bytes")), "groups")
    # A group above one unit's fair share stands alone; there are fewer of those than units.
    alone = F.col("bytes") > (groups.agg(F.sum("bytes")).first()[0] or 0) / units
    small_unit = F.pmod(F.xxhash64("content"), F.lit(units))
    large = scratch.store(groups.where(alone).withColumn("unit", units + F.monotonically_increasing_id()), "large-groups")
    loads = groups.where(~alone).groupBy(small_unit.alias("unit")).agg(F.sum("bytes").alias("bytes"))
    placed = least_loaded_shards(dict(loads.union(large.select("unit", "bytes")).collect()), shards)

    shard_of = spark.createDataFrame(list(placed.items()), "unit long, shard int")
    placed_rows = (
        rows.join(F.broadcast(large.select("content", F.col("unit").alias("own_unit"))), "content", "left")
        .withColumn("unit", F.coalesce("own_unit", small_unit))
        .join(F.broadcast(shard_of), "unit")
        .select("doc_id", "size", "text_crc32", "shard")
    )
    return number_within(placed_rows, ["shard"], ["doc_id"], "slot")
