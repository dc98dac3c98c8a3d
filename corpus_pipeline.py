"""Prepares the documents table for language-model training, stage by stage.

Every stage reads what its predecessor kept and returns documents in the same
columns; the last one returns where each document's tokens go. Rows are judged
one by one, also those that repeat a doc_id. Rows without a doc_id are left out
from the first stage on, since nothing could tell where their tokens went.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icuflow.llm.common import Scratch
from icuflow.llm.decontaminate import find_benchmark_items
from icuflow.llm.exact_dedup import equal_text_groups
from icuflow.llm.jaccard_join import similar_documents
from icuflow.llm.jobs import table, tokenizer_file
from icuflow.llm.packing import pack_documents
from icuflow.llm.toxicity import learn_toxicity, score_toxicity


def with_row_keys(docs: DataFrame) -> DataFrame:
    """The rows that have a doc_id, each with a ``_row`` of its own in the order of the ids: the id itself if none repeats."""
    docs = docs.where("doc_id IS NOT NULL")
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs.withColumn("_row", F.col("doc_id"))
    ordered = docs.withColumn("_row", F.monotonically_increasing_id()).orderBy("doc_id", "_row")
    return Scratch(docs.sparkSession, "rows").store(ordered.withColumn("_row", F.monotonically_increasing_id()), "rows")


def without(docs: DataFrame, rejected: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents that ``rejected`` does not list; it gets rows of (doc_id, text) in which every doc_id is unique."""
    rows = with_row_keys(docs)
    listed = rejected(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row")).distinct()
    return rows.join(listed, "_row", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that are more likely toxic than not."""
    model = learn_toxicity(docs, table(spark, data_dir, "labels"))
    return without(docs, lambda rows: score_toxicity(rows, model).where("score >= 0.5"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of identical texts."""
    return without(docs, lambda rows: equal_text_groups(rows).where("doc_id <> keep_id"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the first document of each group of near-duplicates."""
    return without(docs, lambda rows: similar_documents(rows).where("doc_id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    benchmark = table(spark, data_dir, "benchmark")
    return without(docs, lambda rows: find_benchmark_items(rows, benchmark))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the documents' tokens into training sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents table; each one's result is stored before the next reads it."""
    scratch = Scratch(spark, "corpus")
    docs = table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.store(stage(spark, docs, data_dir), f"stage-{number}")
    return docs
