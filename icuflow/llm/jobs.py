"""Runnable corpus jobs: each takes a Spark session and a folder of tables and returns a DataFrame.

They apply the operators of this package to the whole ``documents`` or
``pages`` table, with the settings used in production.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from icuflow.llm.common import text_of
from icuflow.llm.decontaminate import find_benchmark_items
from icuflow.llm.exact_dedup import equal_text_groups
from icuflow.llm.jaccard_join import similar_documents
from icuflow.llm.packing import pack_documents
from icuflow.llm.phrase_dedup import remove_repeated_passages
from icuflow.llm.pii import BASE_KINDS, personal_data
from icuflow.llm.repeat_dedup import remove_repeated_strings
from icuflow.llm.sharding import shard_documents
from icuflow.llm.source_audit import source_divergence
from icuflow.llm.toxicity import learn_toxicity, score_toxicity
from icuflow.llm.url_filter import Rule, judge_addresses
from icuflow.llm.vector_join import similar_vectors
from icuflow.llm.whitening import in_steps, whiten

SHARDS = 40
ADDRESS_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)
#: One document in so many is held out from learning, by the checksum of its id.
HELD_OUT_ONE_IN = 5
#: Embedding entries are whitened in steps of 1/64, counted from a number that keeps them positive.
ENTRY_STEPS, ENTRY_OFFSET = 64, 1_000_000


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return similar_documents(table(spark, data_dir, "documents"))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's tokens in sequences of fixed length."""
    return pack_documents(table(spark, data_dir, "documents"), tokenizer_file())


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages that occur elsewhere, as a checksum."""
    cut = remove_repeated_passages(table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked."""
    return judge_addresses(table(spark, data_dir, "pages"), ADDRESS_RULES)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT_ONE_IN == 0
    scores = score_toxicity(docs, learn_toxicity(docs, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without byte strings that occurred earlier, as a checksum."""
    cut = remove_repeated_strings(table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return cut.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with shards of near-equal size."""
    placed = shard_documents(table(spark, data_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group of identical texts stays."""
    docs = table(spark, data_dir, "documents")
    digests = docs.select("doc_id", F.sha2(text_of("text").cast("binary"), 256).alias("text_sha256"))
    kept = (F.col("doc_id") == F.col("keep_id")).alias("kept")
    return equal_text_groups(docs).join(digests, "doc_id").select("doc_id", "keep_id", "group_size", kept, "text_sha256")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return find_benchmark_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = personal_data(table(spark, data_dir, "documents"))

    def of_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *[F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(listed(of_kind(*BASE_KINDS)).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings, and which one of each stays."""
    found = similar_vectors(table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leading whitened components of every embedding."""
    vectors = table(spark, data_dir, "embeddings")
    return whiten(vectors.select("vec_id", in_steps("embedding", ENTRY_STEPS, ENTRY_OFFSET).alias("x")))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ, and the terms typical of each."""
    return source_divergence(table(spark, data_dir, "documents"))
