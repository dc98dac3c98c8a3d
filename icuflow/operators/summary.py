"""Per-admission worst scores, stay summaries and sepsis candidate flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from icuflow.functions.scoring import COMPONENT_COLUMNS

SCORE_COLUMNS = list(COMPONENT_COLUMNS.values())

SUMMARY_COLUMNS = ["subject_id", "hadm_id", "stay_id", *SCORE_COLUMNS, "total_sofa_score"]

CANDIDATE_COLUMNS = [
    "subject_id",
    "hadm_id",
    "stay_id",
    "intime",
    "outtime",
    "first_careunit",
    "last_careunit",
    *SCORE_COLUMNS,
    "total_sofa_score",
    "infection_flag",
    "sepsis_candidate_flag",
]


def component_maxima(scored: DataFrame, keys=("subject_id", "hadm_id")) -> DataFrame:
    """Highest score per component for each key, pivoted to four columns.

    A plain grouped aggregate: Spark combines map-side first, so a patient
    holding a large share of all labs still sends one row per key and
    partition through the shuffle.
    """
    aggs = [
        F.max(F.when(F.col("sofa_component") == component, F.col("sofa_score"))).cast("int").alias(column)
        for component, column in COMPONENT_COLUMNS.items()
    ]
    return scored.groupBy(*keys).agg(*aggs)


def worst_component_scores(scored: DataFrame) -> DataFrame:
    """Worst score of each organ component per (subject_id, hadm_id), lab times ignored."""
    return component_maxima(scored)


def infected_admissions(infections: DataFrame) -> DataFrame:
    """Distinct (subject_id, hadm_id) pairs with at least one infection diagnosis."""
    return infections.select("subject_id", "hadm_id").distinct()


def total_score() -> F.Column:
    """Sum of the four component scores with missing ones counted as zero."""
    total = F.lit(0)
    for column in SCORE_COLUMNS:
        total = total + F.coalesce(F.col(column), F.lit(0))
    return total.cast("int")


def sofa_stay_summary(cohort: DataFrame, worst: DataFrame) -> DataFrame:
    """One row per cohort row with its admission's worst component scores and total.

    Every stay of one admission gets the same scores, whatever its times.
    """
    stays = cohort.select("subject_id", "hadm_id", "stay_id")
    joined = stays.join(worst, ["subject_id", "hadm_id"], "left")
    return joined.select("subject_id", "hadm_id", "stay_id", *SCORE_COLUMNS, total_score().alias("total_sofa_score"))


def sepsis_candidates(summary: DataFrame, cohort: DataFrame, infected: DataFrame) -> DataFrame:
    """Summary rows paired with their cohort rows and flagged.

    infection_flag is 1 when the admission has an infection diagnosis;
    sepsis_candidate_flag is 1 when it is infected and the total is at least 2.
    A stay repeated k times in the cohort gives k * k rows, as each summary
    row pairs with every cohort row of the same ids.
    """
    times = cohort.select("subject_id", "hadm_id", "stay_id", "intime", "outtime", "first_careunit", "last_careunit")
    flagged = infected.select("subject_id", "hadm_id").distinct().withColumn("_infected", F.lit(1))
    rows = summary.join(times, ["subject_id", "hadm_id", "stay_id"], "inner").join(
        flagged, ["subject_id", "hadm_id"], "left"
    )
    infection_flag = F.coalesce(F.col("_infected"), F.lit(0)).cast("int")
    candidate = F.when((infection_flag == 1) & (F.col("total_sofa_score") >= 2), 1).otherwise(0).cast("int")
    return rows.select(
        "subject_id",
        "hadm_id",
        "stay_id",
        "intime",
        "outtime",
        "first_careunit",
        "last_careunit",
        *SCORE_COLUMNS,
        "total_sofa_score",
        infection_flag.alias("infection_flag"),
        candidate.alias("sepsis_candidate_flag"),
    )


def stay_window_sepsis_candidates(
    stays: DataFrame, scored: DataFrame, infected: DataFrame, candidates: DataFrame, threshold: int = 2
) -> DataFrame:
    """One row per distinct stay with its scores and flag from labs charted during the stay.

    The admission-wide total and flag of the candidate table stand beside
    them. Labs of one draw are reduced to their worst scores before they meet
    the stays. A stay without a start or end has no labs of its own.
    """
    admission, stay = ["subject_id", "hadm_id"], ["subject_id", "hadm_id", "stay_id", "intime", "outtime"]
    stays = stays.select(*stay).distinct()
    draws = component_maxima(scored, [*admission, "charttime"])
    within = stays.join(draws, admission).where(F.col("charttime").between(F.col("intime"), F.col("outtime")))
    worst = within.groupBy(*stay).agg(*[F.max(c).alias(c) for c in SCORE_COLUMNS])
    flagged = infected.select(*admission).distinct().withColumn("_infected", F.lit(1))
    overall = candidates.select(*stay[:3], "total_sofa_score", "sepsis_candidate_flag").distinct()
    rows = stays.join(worst, stay, "left").join(flagged, admission, "left").join(overall, stay[:3], "left")
    infection_flag = F.coalesce("_infected", F.lit(0))
    candidate = F.when((infection_flag == 1) & (total_score() >= threshold), 1).otherwise(0)
    return rows.select(
        *stay,
        *SCORE_COLUMNS,
        total_score().alias("window_sofa_score"),
        infection_flag.cast("int").alias("infection_flag"),
        candidate.cast("int").alias("window_candidate_flag"),
        "total_sofa_score",
        "sepsis_candidate_flag",
    )


def candidate_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Stays whose total organ score differs between two candidate tables, with both scores and flags."""
    stay = ["subject_id", "hadm_id", "stay_id"]

    def side(candidates: DataFrame, name: str) -> DataFrame:
        score, flag = F.col("total_sofa_score"), F.col("sepsis_candidate_flag")
        rows = candidates.select(*stay, score.alias(f"{name}_total_sofa_score"), flag.alias(f"{name}_candidate_flag"))
        return rows.distinct()

    changed = side(before, "old").join(side(after, "new"), stay).where("old_total_sofa_score <> new_total_sofa_score")
    return changed.select(*stay, *[f"{side}_{c}" for c in ("total_sofa_score", "candidate_flag") for side in ("old", "new")])
