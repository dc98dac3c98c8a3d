"""Exact duplicates through block names: equal texts get equal integer identities, without hash collisions.

Texts are cut into blocks of fixed size. The distinct blocks are sorted and
numbered, so that a block's number is its name. Adjacent names then form
pairs, which are sorted and numbered in turn, until each text has a single
name. Two texts have the same name on the same level exactly when all their
bytes agree.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from icuflow.llm.common import Scratch, identified_texts

BLOCK_BYTES = 16384


def equal_text_groups(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES, fingerprint: Callable[[Column], Column] = F.xxhash64
) -> DataFrame:
    """Groups the documents (doc_id, text) whose texts are identical.

    Returns doc_id, keep_id (the group's largest doc_id) and group_size. A null
    text counts as empty; all empty texts are one group. Rows that repeat both
    id and text count as one document. Rows without a doc_id are left out. Other
    columns are ignored, and an empty table gives an empty result.

    ``fingerprint`` only makes the lookup of block names cheap: blocks that
    share a fingerprint are told apart by their bytes.
    """
    scratch = Scratch(docs.sparkSession, "equal-texts")
    blocks = _blocks(docs, block_bytes, fingerprint)
    names = scratch.store(_numbered(blocks.select("print", "block").distinct()), "block-names", large=True)
    sequence = scratch.store(_named_blocks(blocks, names), "names-0")
    scratch.drop("block-names")

    whole = sequence.where("parts = 1").select("doc_id", F.lit(0).alias("level"), "name")
    longest = sequence.agg(F.max("parts")).first()[0] or 1
    level = 0
    while longest > 1:
        level += 1
        pairs = (
            sequence.where("parts > 1")
            .groupBy("doc_id", "version", "parts", F.floor(F.col("part") / 2).cast("int").alias("half"))
            .agg(
                F.max(F.when(F.col("part") % 2 == 0, F.col("name"))).alias("left"),
                F.coalesce(F.max(F.when(F.col("part") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"),
            )
        )
        names = scratch.store(_numbered(pairs.select("left", "right").distinct()), f"pair-names-{level}")
        named = pairs.join(names, ["left", "right"]).select(
            "doc_id", "version", F.ceil(F.col("parts") / 2).cast("int").alias("parts"), F.col("half").alias("part"), "name"
        )
        sequence = scratch.store(named, f"names-{level}")
        whole = whole.union(sequence.where("parts = 1").select("doc_id", F.lit(level).alias("level"), "name"))
        longest = (longest + 1) // 2

    groups = whole.groupBy("level", "name").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return whole.join(groups, ["level", "name"]).select("doc_id", "keep_id", "group_size")


def _blocks(docs: DataFrame, block_bytes: int, fingerprint: Callable[[Column], Column]) -> DataFrame:
    """One row per block: doc_id, version (tells apart texts under a repeated id), parts, part, block, print."""
    data = identified_texts(docs).select("doc_id", F.col("text").cast("binary").alias("data"))
    # The bytes enter the inner function as an array element, so each cut copies one block and not the whole text.
    cut = f"""transform(array(data), d -> transform(
        sequence(0, CAST(greatest(length(d) - 1, 0) DIV {block_bytes} AS INT)),
        i -> substring(d, i * {block_bytes} + 1, {block_bytes})))[0]"""
    return (
        data.select("doc_id", F.xxhash64("data").alias("version"), F.expr(cut).alias("blocks"))
        .select("doc_id", "version", F.size("blocks").alias("parts"), F.posexplode("blocks").alias("part", "block"))
        .withColumn("print", fingerprint(F.col("block")).cast("long"))
    )


def _numbered(distinct: DataFrame) -> DataFrame:
    """Sorts distinct rows and numbers them; the caller stores the result, which fixes the numbers."""
    return distinct.sortWithinPartitions(*distinct.columns).withColumn("name", F.monotonically_increasing_id())


def _named_blocks(blocks: DataFrame, names: DataFrame) -> DataFrame:
    """Replaces blocks by their names, by fingerprint alone wherever a fingerprint stands for one block only."""
    columns = ["doc_id", "version", "parts", "part", "name"]
    by_print = names.groupBy("print").agg(F.min("name").alias("name"), F.count(F.lit(1)).alias("blocks"))
    named = blocks.drop("block").join(by_print.where("blocks = 1"), "print").select(*columns)
    shared = by_print.where("blocks > 1").select("print")
    if not shared.isEmpty():
        told_apart = names.join(shared, "print", "left_semi")
        named = named.union(blocks.join(told_apart, ["print", "block"]).select(*columns))
    return named.distinct()
