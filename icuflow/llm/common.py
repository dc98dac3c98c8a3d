"""Helpers shared by the corpus operators: stored intermediate tables, gapless numbering, linked groups."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from icuflow.sources.store import checkpoint_root


class Scratch:
    """Intermediate tables of one run, written to the cluster's shared checkpoint folder.

    A stored table survives lost executors and is computed once, however
    often later steps read it.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"

    def store(self, df: DataFrame, name: str, large: bool = False) -> DataFrame:
        """Writes the table and returns a scan of it; after a ``large`` one, the shuffle files behind it are released."""
        df.write.option("compression", "zstd").parquet(f"{self.root}/{name}")
        if large:
            # Spark deletes shuffle files once the driver's garbage collector finds their plan unused, which takes two rounds.
            self.spark._jvm.System.gc()
            time.sleep(0.3)
            self.spark._jvm.System.gc()
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{name}")

    def drop(self, name: str) -> None:
        """Deletes a table stored earlier in this run and no longer read."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def number_within(df: DataFrame, keys: list[str], row_id: list[str], position: str) -> DataFrame:
    """Adds a gapless ``position`` from 0 within each key, also for keys with very many rows.

    A key's rows are split into hash blocks of ``row_id``; each block is
    numbered on its own and starts where the blocks before it end.
    """
    blocks = shuffle_partitions(df.sparkSession)
    split = df.withColumn("_block", F.pmod(F.xxhash64(*row_id), F.lit(blocks)).cast("int"))
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        split.groupBy(*keys, "_block")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(*keys, "_block", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    )
    within = F.row_number().over(Window.partitionBy(*keys, "_block").orderBy(*row_id)) - 1
    return (
        split.withColumn("_within", within)
        .join(starts, [*keys, "_block"])
        .withColumn(position, (F.col("_start") + F.col("_within")).cast("long"))
        .drop("_block", "_start", "_within")
    )


def linked_groups(edges: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """Connected groups of the undirected links ``a``-``b``: rows (node, root), root the smallest node of the group.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours likewise. The
    links shrink to one star per group in a logarithmic number of rounds,
    and no group is ever gathered in one place.
    """
    links = scratch.store(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(),
        f"{name}-links-0",
    )
    turn = 0
    while True:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a <> b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (
            large.join(low, "a")
            .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))))
            .select("col.*")
            .where("a <> b")
            .distinct()
        )
        turn += 1
        after = scratch.store(small, f"{name}-links-{turn}")
        same = _signature(links) == _signature(after)
        scratch.drop(f"{name}-links-{turn - 1}")
        links = after
        if same:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _signature(links: DataFrame) -> tuple:
    """Row count and order-free checksums of a link table."""
    return tuple(
        links.agg(
            F.count(F.lit(1)),
            F.bit_xor(F.xxhash64("a", "b")),
            F.sum(F.xxhash64("b", "a").cast("decimal(38,0)")),
        ).first()
    )


def text_of(column: str | Column) -> Column:
    """The text, a null one as empty."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def identified_texts(docs: DataFrame) -> DataFrame:
    """Just doc_id and text (null as empty) of the rows that have a doc_id."""
    return docs.where("doc_id IS NOT NULL").select("doc_id", text_of("text").alias("text"))
