"""Analytics views and dashboard aggregates over the Gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Names under which the two analytics views are published.
SEPSIS_VIEW = "v_sepsis_analytics"
SOFA_LAB_VIEW = "v_sofa_lab_analytics"


def sepsis_analytics_view(candidates: DataFrame, dim_patient: DataFrame, dim_admission: DataFrame) -> DataFrame:
    """Candidates with patient demographics and admission outcome; never multiplies rows."""
    patients = dim_patient.select("subject_id", "gender", "anchor_age", "race")
    admissions = dim_admission.select("hadm_id", "admission_type", "dischtime", "deathtime")
    joined = candidates.join(patients, "subject_id", "left").join(admissions, "hadm_id", "left")
    return joined.select(
        "subject_id",
        "hadm_id",
        "stay_id",
        "intime",
        "outtime",
        "first_careunit",
        "last_careunit",
        "renal_score",
        "liver_score",
        "coag_score",
        "resp_score",
        "total_sofa_score",
        "infection_flag",
        "sepsis_candidate_flag",
        "gender",
        "anchor_age",
        "race",
        "admission_type",
        "dischtime",
        "deathtime",
        F.when(F.col("deathtime").isNotNull(), 1).otherwise(0).cast("int").alias("died"),
    )


def sofa_lab_analytics_view(
    fact: DataFrame, dim_patient: DataFrame, dim_admission: DataFrame, dim_stay: DataFrame
) -> DataFrame:
    """Each fact lab with patient, admission and stay attributes.

    dim_stay may repeat a stay; identical (stay_id, first_careunit, intime)
    copies count once, distinct versions give one row each.

    Patients and admissions are looked up once for each admission with labs.
    The fact comes out of its own last join arranged by admission, so the labs
    need not be shuffled again for this; only stays are matched lab by lab.
    """
    patients = dim_patient.select("subject_id", F.col("patient_sk").alias("_patient_sk"), "gender", "anchor_age")
    admissions = dim_admission.select("hadm_id", F.col("admission_sk").alias("_admission_sk"), "admission_type", "admission_location")
    stays = dim_stay.select("stay_sk", "stay_id", "first_careunit", "intime").distinct()
    known = fact.select("subject_id", "hadm_id").distinct().join(patients, "subject_id", "left").join(admissions, "hadm_id", "left")
    known = known.withColumnsRenamed({"subject_id": "_k_subject", "hadm_id": "_k_hadm"})
    same_admission = F.col("subject_id").eqNullSafe(F.col("_k_subject")) & F.col("hadm_id").eqNullSafe(F.col("_k_hadm"))
    of_patient, of_admission = F.col("patient_sk") == F.col("_patient_sk"), F.col("admission_sk") == F.col("_admission_sk")
    joined = fact.join(known, same_admission, "left").withColumns(
        {c: F.when(of_patient, F.col(c)) for c in ("gender", "anchor_age")}
        | {c: F.when(of_admission, F.col(c)) for c in ("admission_type", "admission_location")}
    )
    joined = joined.join(stays, "stay_sk", "left")
    return joined.select(
        "labevent_id",
        "subject_id",
        "hadm_id",
        "itemid",
        "sofa_component",
        "charttime",
        "valuenum",
        "sofa_score",
        "valueuom",
        "flag",
        "gender",
        "anchor_age",
        "admission_type",
        "admission_location",
        "stay_id",
        "first_careunit",
        "intime",
    )


def severity_distribution(candidates: DataFrame) -> DataFrame:
    """Number of distinct stays at each total organ score."""
    return (
        candidates.groupBy("total_sofa_score")
        .agg(F.count_distinct("stay_id").cast("bigint").alias("stays"))
        .orderBy("total_sofa_score")
    )


def mortality_by_flag(candidates: DataFrame, dim_admission: DataFrame) -> DataFrame:
    """Distinct stays, in-hospital deaths and death rate per candidate flag."""
    died = dim_admission.select("hadm_id", F.col("deathtime").isNotNull().alias("_died"))
    rows = candidates.select("sepsis_candidate_flag", "stay_id", "hadm_id").distinct().join(died, "hadm_id", "left")
    stats = rows.groupBy("sepsis_candidate_flag").agg(
        F.count_distinct("stay_id").alias("stays"),
        F.count_distinct(F.when(F.col("_died"), F.col("stay_id"))).alias("deaths"),
    )
    return stats.select(
        "sepsis_candidate_flag",
        F.col("stays").cast("bigint"),
        F.col("deaths").cast("bigint"),
        (F.col("deaths") / F.col("stays")).cast("double").alias("death_rate"),
    ).orderBy("sepsis_candidate_flag")


def care_unit_breakdown(candidates: DataFrame) -> DataFrame:
    """Distinct stays and candidate stays per first care unit, with the candidate rate."""
    stats = candidates.groupBy("first_careunit").agg(
        F.count_distinct("stay_id").alias("stays"),
        F.count_distinct(F.when(F.col("sepsis_candidate_flag") == 1, F.col("stay_id"))).alias("candidates"),
    )
    return stats.select(
        "first_careunit",
        F.col("stays").cast("bigint"),
        F.col("candidates").cast("bigint"),
        (F.col("candidates") / F.col("stays")).cast("double").alias("candidate_rate"),
    ).orderBy(F.asc_nulls_last("first_careunit"))
