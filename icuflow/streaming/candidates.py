"""Keeping the sepsis candidates and first-day sepsis answers current as labs stream in.

Labs arrive in any order and batch sizes. The running state lives in Spark's
checkpointed state store: per-admission component maxima for the
candidates, per-stay weighted first-day sums for Q1. Both only grow, so a
stay's flag never falls back. No watermark is used: a late lab, whatever
its chart time, still counts. After each batch, the rows of the stays whose
state changed are written as that batch's partition of a change log; the
current table is, per key, the rows of the latest batch that touched it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icuflow.functions.times import within_hours
from icuflow.operators import clean, cohort, scoring, summary
from icuflow.plans.derived import Derived
from icuflow.sources.bronze import LABEVENTS_SCHEMA
from icuflow.streaming.common import (
    DEFAULT_SNAPSHOT_EVERY,
    StreamPaths,
    read_current,
    run_to_end,
    snapshot_if_due,
    table_stream,
    write_batch,
)

BASELINE_BATCH = -1
CANDIDATE_KEYS = ["subject_id", "hadm_id"]
FIRST_DAY_KEYS = ["subject_id", "stay_id"]


def scored_lab_stream(lab_stream: DataFrame) -> DataFrame:
    """Stateless cleaning and scoring of a lab stream."""
    return scoring.score_sofa_labs(clean.clean_sofa_labs(lab_stream))


def start_candidate_updates(
    lab_stream: DataFrame,
    cohort_rows: DataFrame,
    infected: DataFrame,
    changes_path: str,
    checkpoint: str,
    continuous: str | None = None,
    snapshot_every: int = DEFAULT_SNAPSHOT_EVERY,
):
    """Streams per-admission maxima and publishes the candidate rows of changed admissions.

    ``cohort_rows`` and ``infected`` are static tables read from storage.
    Before the first batch, every stay is published with no scores (batch
    -1), so stays whose admission never gets a lab are present too.
    """
    spark = lab_stream.sparkSession
    try:
        spark.read.parquet(f"{changes_path}/batch_id={BASELINE_BATCH}").schema
    except AnalysisException:
        empty = summary.worst_component_scores(scoring.score_sofa_labs(clean.clean_sofa_labs(
            spark.createDataFrame([], LABEVENTS_SCHEMA))))
        baseline = summary.sepsis_candidates(summary.sofa_stay_summary(cohort_rows, empty), cohort_rows, infected)
        write_batch(baseline, changes_path, BASELINE_BATCH)

    maxima = summary.component_maxima(scored_lab_stream(lab_stream))

    def publish(updated: DataFrame, batch_id: int) -> None:
        updated = updated.persist()
        changed = cohort_rows.join(updated.select("subject_id", "hadm_id"), ["subject_id", "hadm_id"], "left_semi")
        rows = summary.sepsis_candidates(summary.sofa_stay_summary(changed, updated), changed, infected)
        write_batch(rows, changes_path, batch_id)
        updated.unpersist()
        snapshot_if_due(updated.sparkSession, changes_path, CANDIDATE_KEYS, batch_id, snapshot_every)

    writer = (
        maxima.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
    )
    return run_to_end(writer, continuous)


def current_candidates(spark: SparkSession, changes_path: str) -> DataFrame:
    """The published candidate table: per admission, the rows of its latest change."""
    return read_current(spark, changes_path, CANDIDATE_KEYS).select(*summary.CANDIDATE_COLUMNS)


def stream_sepsis_candidates(
    spark: SparkSession, data_dir: str, max_files: int | None = None, snapshot_every: int = DEFAULT_SNAPSHOT_EVERY
) -> DataFrame:
    """Streams the labs of ``data_dir`` against its other tables; returns the current candidates."""
    paths = StreamPaths(spark, "stream_sepsis_candidates", data_dir)
    d = Derived.of(spark, data_dir)
    cohort_rows = paths.store.replace(d.icu_cohort, "streams", "stream_sepsis_candidates_cohort")
    infected = paths.store.replace(d.infected_admissions, "streams", "stream_sepsis_candidates_infected")
    labs = table_stream(spark, data_dir, "labevents", LABEVENTS_SCHEMA, max_files)
    changes = paths.change_log()
    start_candidate_updates(labs, cohort_rows, infected, changes, paths.checkpoint, snapshot_every=snapshot_every)
    return current_candidates(spark, changes)


def start_first_day_updates(
    lab_stream: DataFrame,
    cohort_rows: DataFrame,
    weights: DataFrame,
    changes_path: str,
    checkpoint: str,
    hours: int = 24,
    threshold: int = 2,
    continuous: str | None = None,
    snapshot_every: int = DEFAULT_SNAPSHOT_EVERY,
):
    """Streams per-stay weighted first-day sums; publishes stays once their sum reaches the threshold.

    Each lab is matched to the infected cohort rows of its admission whose
    first day contains it (a stream-static interval join); the products of
    score and infection weight are summed per (subject_id, stay_id) in the
    state store.
    """
    stays = (
        cohort_rows.where(F.col("intime").isNotNull())
        .select("subject_id", "stay_id", F.col("hadm_id").alias("_c_hadm"), "intime")
        .join(weights.withColumnRenamed("hadm_id", "_c_hadm"), "_c_hadm", "inner")
    )
    labs = scored_lab_stream(lab_stream).select("hadm_id", "charttime", "sofa_score")
    pairs = labs.join(
        stays, (labs["hadm_id"] == stays["_c_hadm"]) & within_hours(labs["charttime"], stays["intime"], hours), "inner"
    )
    sums = pairs.groupBy("subject_id", "stay_id").agg(
        F.sum(F.col("sofa_score").cast("bigint") * F.col("weight")).alias("total_24hr_sofa")
    )

    def publish(updated: DataFrame, batch_id: int) -> None:
        write_batch(updated.where(F.col("total_24hr_sofa") >= threshold), changes_path, batch_id)
        snapshot_if_due(updated.sparkSession, changes_path, FIRST_DAY_KEYS, batch_id, snapshot_every)

    writer = sums.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return run_to_end(writer, continuous)


def current_first_day_sepsis(spark: SparkSession, changes_path: str) -> DataFrame:
    """Flagged stays with their latest running totals."""
    try:
        spark.read.parquet(changes_path).schema
    except AnalysisException:
        return spark.createDataFrame([], "subject_id bigint, stay_id bigint, total_24hr_sofa bigint")
    return read_current(spark, changes_path, FIRST_DAY_KEYS).select(
        "subject_id", "stay_id", F.col("total_24hr_sofa").cast("bigint")
    )


def stream_first_day_sepsis(
    spark: SparkSession, data_dir: str, max_files: int | None = None, snapshot_every: int = DEFAULT_SNAPSHOT_EVERY
) -> DataFrame:
    """Streams the labs of ``data_dir``; returns the stays flagged by weighted first-day scores."""
    paths = StreamPaths(spark, "stream_first_day_sepsis", data_dir)
    d = Derived.of(spark, data_dir)
    cohort_rows = paths.store.replace(d.icu_cohort, "streams", "stream_first_day_sepsis_cohort")
    weights = paths.store.replace(cohort.infection_weights(d.infection_diagnoses), "streams", "stream_first_day_sepsis_weights")
    labs = table_stream(spark, data_dir, "labevents", LABEVENTS_SCHEMA, max_files)
    changes = paths.change_log()
    start_first_day_updates(labs, cohort_rows, weights, changes, paths.checkpoint, snapshot_every=snapshot_every)
    return current_first_day_sepsis(spark, changes)
