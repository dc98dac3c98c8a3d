"""Cohort queries over the ICU cohort, infection diagnoses and scored labs.

Q1 first-day sepsis, Q2 shared critical profile, Q3 missing labs and Q4 lab
statistics by gender, plus the nested benchmark cohorts. Each query is
written so that no step grows faster than its inputs: scores are summed
before they are weighted, lab counts are aggregated per admission before
they meet cohort rows, and Q2 compares each patient with the smallest id of
a code instead of forming patient pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from icuflow.functions.times import within_hours
from icuflow.operators.ranking import order_nulls_last
from icuflow.operators.skew import salted_join

COHORT_SIZES = (100, 500, 1000, 5000)


def sample_cohort(cohort: DataFrame, sizes=COHORT_SIZES) -> DataFrame:
    """Nested cohorts: for each size n, the first n distinct subject_ids in ascending order.

    The ordered cut keeps at most ``max(sizes)`` ids (a bounded top-k), and
    the sizes are attached by exploding a literal array rather than joining.
    """
    limit = max(sizes)
    ids = cohort.where(F.col("subject_id").isNotNull()).select("subject_id").distinct().orderBy("subject_id").limit(limit)
    ranked = ids.withColumn("_rank", F.row_number().over(Window.orderBy("subject_id")))
    sized = ranked.withColumn("cohort_size", F.explode(F.array(*[F.lit(int(n)) for n in sizes])))
    return sized.where(F.col("_rank") <= F.col("cohort_size")).select(F.col("cohort_size").cast("int"), "subject_id")


def restrict_to_cohort(df: DataFrame, subjects: DataFrame, column: str = "subject_id") -> DataFrame:
    """Rows of ``df`` whose subject is in ``subjects``, each kept once (a semi join)."""
    ids = subjects.select(F.col("subject_id").alias(column)).distinct()
    return df.join(ids, column, "left_semi").select(*df.columns)


def labs_in_first_day(cohort: DataFrame, scored: DataFrame, hours: int = 24) -> DataFrame:
    """Pairs of a cohort row and a scored lab of its admission within ``hours`` after intime.

    An interval join: equi join on hadm_id with intime <= charttime <= intime + hours.
    Admissions holding very many labs are split across tasks.
    """
    c = cohort.where(F.col("intime").isNotNull()).select(
        "subject_id", "stay_id", "intime", F.col("hadm_id").alias("_c_hadm")
    )
    labs = scored.select("hadm_id", "labevent_id", "sofa_component", "charttime", "sofa_score")
    pairs = salted_join(
        labs,
        c,
        ["hadm_id"],
        spread_by=["labevent_id", "charttime"],
        small_keys=["_c_hadm"],
        condition=within_hours(labs["charttime"], c["intime"], hours),
    )
    return pairs.select("subject_id", "stay_id", "intime", "labevent_id", "sofa_component", "charttime", "sofa_score")


def infection_weights(infections: DataFrame, weighted: bool = True) -> DataFrame:
    """Per admission, the weight of its labs: infection rows (or 1 if unweighted)."""
    per_hadm = infections.groupBy("hadm_id").agg(F.count(F.lit(1)).alias("weight"))
    if not weighted:
        per_hadm = per_hadm.select("hadm_id", F.lit(1).cast("bigint").alias("weight"))
    return per_hadm


def first_day_sepsis(
    cohort: DataFrame,
    infections: DataFrame,
    scored: DataFrame,
    weighted: bool = True,
    hours: int = 24,
    threshold: int = 2,
) -> DataFrame:
    """Q1: stays whose first-day lab scores, weighted per admission, sum to the threshold.

    The weight of a (cohort row, lab) pair is the admission's number of
    infection rows (``weighted``) or 1 for any infected admission. As the
    weight depends only on the admission, scores are summed per cohort row
    first and multiplied once, instead of joining every lab to every
    infection row. Labs of one draw share a charttime, so they are summed per
    (admission, charttime) before the interval join.
    """
    weights = infection_weights(infections, weighted)
    per_time = scored.groupBy("hadm_id", "charttime").agg(F.sum("sofa_score").alias("_score"))
    c = cohort.where(F.col("intime").isNotNull()).select("subject_id", "stay_id", "hadm_id", "intime")
    c = c.join(weights, "hadm_id", "inner")
    pt = per_time.withColumnRenamed("hadm_id", "_l_hadm")
    pairs = salted_join(
        pt,
        c,
        ["_l_hadm"],
        spread_by=["charttime"],
        small_keys=["hadm_id"],
        condition=within_hours(pt["charttime"], c["intime"], hours),
    )
    totals = pairs.groupBy("subject_id", "stay_id").agg(
        F.sum(F.col("_score").cast("bigint") * F.col("weight")).alias("total_24hr_sofa")
    )
    return totals.where(F.col("total_24hr_sofa") >= threshold).select(
        "subject_id", "stay_id", F.col("total_24hr_sofa").cast("bigint")
    )


def critical_codes(cohort: DataFrame, infections: DataFrame, scored: DataFrame, critical_score: int = 4) -> DataFrame:
    """Distinct (subject_id, icd_code) where one of the subject's ICU admissions has
    that infection code and a lab at the critical score."""
    critical_hadm = scored.where(F.col("sofa_score") == critical_score).select("hadm_id").distinct()
    admissions = cohort.select("subject_id", "hadm_id").distinct().join(critical_hadm, "hadm_id", "left_semi")
    codes = infections.select("hadm_id", "icd_code").distinct()
    return admissions.join(codes, "hadm_id", "inner").select("subject_id", "icd_code").distinct()


def count_sharing_lower_id(pairs: DataFrame, key: str = "icd_code") -> DataFrame:
    """Number of distinct subjects that share a key with a subject of smaller id.

    A subject s counts when, for some key, the smallest subject of that key
    is below s. Comparing with the per-key minimum gives the same answer as a
    theta self-join on ``s2 < s`` without materialising any pair, and the
    minimum is a partially aggregated group-by, so a key held by a large
    share of subjects still reduces map-side.
    """
    lowest = pairs.groupBy(key).agg(F.min("subject_id").alias("_lowest"))
    above = pairs.join(lowest, key, "inner").where(F.col("subject_id") > F.col("_lowest"))
    return above.agg(F.count_distinct("subject_id").cast("bigint").alias("matched_patients"))


def shared_critical_patients(cohort: DataFrame, infections: DataFrame, scored: DataFrame) -> DataFrame:
    """Q2: patients sharing an infection code with a lower-id patient, both critical."""
    return count_sharing_lower_id(critical_codes(cohort, infections, scored))


def infected_without_labs(cohort: DataFrame, infections: DataFrame, scored: DataFrame) -> DataFrame:
    """Q3: distinct subjects with an infected ICU admission that has no scored lab."""
    # Distinct keys on the right of the semi and anti joins: a hot admission
    # collapses map-side instead of landing whole in one task.
    infected_hadm = infections.select("hadm_id").distinct()
    lab_hadm = scored.select("hadm_id").distinct()
    rows = (
        cohort.select("subject_id", "hadm_id")
        .join(infected_hadm, "hadm_id", "left_semi")
        .join(lab_hadm, "hadm_id", "left_anti")
    )
    return rows.agg(F.count_distinct("subject_id").cast("bigint").alias("missing_labs"))


def lab_stats_by_gender(cohort: DataFrame, scored: DataFrame) -> DataFrame:
    """Q4: scored labs and their mean score by gender, one count per cohort row of the admission.

    Labs are aggregated per admission (count and score sum) before meeting
    the cohort rows, so the join never builds the (cohort row, lab) pairs.
    """
    per_hadm = scored.groupBy("hadm_id").agg(
        F.count("itemid").alias("_labs"), F.sum("sofa_score").cast("bigint").alias("_score")
    )
    rows = cohort.select("hadm_id", "gender").join(per_hadm, "hadm_id", "inner")
    stats = rows.groupBy("gender").agg(F.sum("_labs").alias("_labs"), F.sum("_score").alias("_score"))
    out = stats.select(
        "gender",
        F.col("_labs").cast("bigint").alias("total_labs"),
        (F.col("_score") / F.col("_labs")).cast("double").alias("average_sofa"),
    )
    return order_nulls_last(out, ["gender"])
