"""Gold star schema: four dimensions and the scored-lab fact.

Dimensions take per-column maxima (so one row may mix values of different
source rows) and hashed keys; the fact looks its keys up in the dimensions,
so labs outside the ICU cohort keep null keys rather than computed ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from icuflow.functions.keys import component_key, surrogate_key, with_audit_times
from icuflow.functions.times import minute_distance, minute_index
from icuflow.operators.skew import salted_join

AUDIT_COLUMNS = ["created_at", "updated_at"]


def dim_patient(cohort: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row per cohort subject with per-column maximum attributes and patient_sk."""
    attrs = ["gender", "anchor_age", "anchor_year", "anchor_year_group", "race"]
    grouped = cohort.where(F.col("subject_id").isNotNull()).groupBy("subject_id").agg(*[F.max(c).alias(c) for c in attrs])
    out = grouped.select(surrogate_key(F.col("subject_id")).alias("patient_sk"), "subject_id", *attrs)
    return with_audit_times(out, as_of)


def dim_admission(cohort: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row per cohort admission with per-column maximum attributes and admission_sk."""
    attrs = [
        "admittime",
        "dischtime",
        "deathtime",
        "admission_type",
        "admission_location",
        "discharge_location",
        "insurance",
        "language",
        "marital_status",
    ]
    grouped = cohort.where(F.col("hadm_id").isNotNull()).groupBy("hadm_id").agg(*[F.max(c).alias(c) for c in attrs])
    out = grouped.select(surrogate_key(F.col("hadm_id")).alias("admission_sk"), "hadm_id", *attrs)
    return with_audit_times(out, as_of)


def dim_stay(cohort: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Every cohort row with a stay_id, its stay attributes and stay_sk; no grouping."""
    out = cohort.where(F.col("stay_id").isNotNull()).select(
        surrogate_key(F.col("stay_id")).alias("stay_sk"),
        "stay_id",
        "subject_id",
        "hadm_id",
        "first_careunit",
        "last_careunit",
        "intime",
        "outtime",
        "los",
    )
    return with_audit_times(out, as_of)


def dim_lab_component(clean_labs: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row per (itemid, sofa_component) with its greatest unit text and a composite key."""
    grouped = (
        clean_labs.where(F.col("itemid").isNotNull())
        .groupBy("itemid", "sofa_component")
        .agg(F.max("valueuom").alias("valueuom"))
    )
    out = grouped.select(
        component_key(F.col("itemid"), F.col("sofa_component")).alias("lab_component_sk"),
        "itemid",
        "sofa_component",
        "valueuom",
    )
    return with_audit_times(out, as_of)


def stay_candidates(scored: DataFrame, stays: DataFrame) -> DataFrame:
    """Every (lab, stay of the lab's admission) pair with its minute distance.

    Lab rows are first collapsed to distinct (labevent_id, subject_id,
    hadm_id, charttime), so exact repeats do not widen the join. Labs with
    no stay keep one row with null stay columns. Admissions holding very
    many labs are split across tasks (see :mod:`icuflow.operators.skew`).
    """
    labs = (
        scored.where(F.col("labevent_id").isNotNull())
        .select("labevent_id", "subject_id", "hadm_id", "charttime")
        .distinct()
    )
    st = stays.select(
        F.col("subject_id").alias("_s_subject"),
        F.col("hadm_id").alias("_s_hadm"),
        "stay_id",
        "stay_sk",
        "intime",
        "outtime",
    )
    pairs = salted_join(
        labs,
        st,
        ["subject_id", "hadm_id"],
        spread_by=["labevent_id", "charttime"],
        how="left",
        small_keys=["_s_subject", "_s_hadm"],
    )
    return pairs.select(
        "labevent_id",
        "charttime",
        "stay_id",
        "stay_sk",
        "intime",
        "outtime",
        minute_distance(F.col("charttime"), F.col("intime")).alias("distance_minutes"),
    )


# Rank of a candidate stay without an intime: after every real distance.
_NO_TIME_RANK = 2**63 - 1


def nearest_stay(scored: DataFrame, stays: DataFrame) -> DataFrame:
    """For each distinct labevent_id, the stay of its admission whose start is closest in minutes.

    An as-of join without tolerance, before or after. Ties go to the smaller
    stay_id; stays with a null intime rank last. Each admission's stays travel
    as one array, and a lab finds its stay inside its own row, so labs are read
    once and never multiplied by stays. Rows that share a labevent_id are then
    reduced to the best of their choices, by hash aggregates over plain numbers.
    """
    starts = stays.where(F.col("stay_id").isNotNull()).groupBy("subject_id", "hadm_id").agg(
        F.collect_set(F.struct(minute_index(F.col("intime")).alias("start"), "stay_id")).alias("_stays")
    )
    labs = scored.where(F.col("labevent_id").isNotNull()).select(
        "labevent_id", "subject_id", "hadm_id", minute_index(F.col("charttime")).alias("_minute")
    )

    def ranked(stay: Column) -> Column:
        distance = F.coalesce(F.abs(F.col("_minute") - stay["start"]), F.lit(_NO_TIME_RANK))
        return F.struct(distance.alias("rank"), stay["stay_id"].alias("stay_id"))

    found = labs.join(starts, ["subject_id", "hadm_id"], "left").select("labevent_id", F.array_min(F.transform("_stays", ranked)).alias("_best"))
    by_rank = found.groupBy("labevent_id", F.col("_best.rank").alias("_rank")).agg(F.min("_best.stay_id").alias("stay_id"))
    chosen = by_rank.groupBy("labevent_id").agg(F.min_by("stay_id", "_rank").alias("stay_id"), F.min("_rank").alias("_rank"))
    return chosen.select(
        "labevent_id",
        "stay_id",
        surrogate_key(F.col("stay_id")).alias("stay_sk"),
        F.when(F.col("_rank") != _NO_TIME_RANK, F.col("_rank")).cast("bigint").alias("distance_minutes"),
    )


FACT_COLUMNS = [
    "fact_sofa_lab_sk",
    "patient_sk",
    "admission_sk",
    "stay_sk",
    "lab_component_sk",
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
    *AUDIT_COLUMNS,
]


def fact_sofa_lab(
    scored: DataFrame,
    patients: DataFrame,
    admissions: DataFrame,
    nearest: DataFrame,
    components: DataFrame,
    as_of: dt.datetime,
) -> DataFrame:
    """One fact row per scored lab with its four dimension keys looked up (left joins).

    Each dimension has at most one row per key, so rows never multiply.
    Patient and admission keys are looked up once per distinct
    (subject_id, hadm_id) of the labs, a table of admission grain, which is
    then joined back; the lab-grain rows are shuffled at most twice (by
    labevent_id and by admission) even when no dimension fits a broadcast.
    The admission comes last: the long hashed keys it adds are not shuffled,
    and what reads the fact finds it arranged by admission.
    """
    pairs = scored.select("subject_id", "hadm_id").distinct()
    keyed = (
        pairs.join(patients.select("subject_id", "patient_sk"), "subject_id", "left")
        .join(admissions.select("hadm_id", "admission_sk"), "hadm_id", "left")
        .select(
            F.col("subject_id").alias("_k_subject"),
            F.col("hadm_id").alias("_k_hadm"),
            "patient_sk",
            "admission_sk",
        )
    )
    with_stays = scored.join(nearest.select("labevent_id", "stay_sk"), "labevent_id", "left").join(
        components.select("itemid", "sofa_component", "lab_component_sk"), ["itemid", "sofa_component"], "left"
    )
    # Null-safe, so a lab with one null id still finds the keys of its other id.
    fact = with_stays.join(
        keyed,
        with_stays["subject_id"].eqNullSafe(keyed["_k_subject"]) & with_stays["hadm_id"].eqNullSafe(keyed["_k_hadm"]),
        "left",
    )
    out = fact.select(
        surrogate_key(F.col("labevent_id")).alias("fact_sofa_lab_sk"),
        "patient_sk",
        "admission_sk",
        "stay_sk",
        "lab_component_sk",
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
    )
    return with_audit_times(out, as_of)
