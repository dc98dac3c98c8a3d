"""Organ scores measured against the patient's own level before the admission."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from icuflow.operators.summary import SCORE_COLUMNS, component_maxima, total_score

ADMISSION = ["subject_id", "hadm_id"]


def baseline_scores(admissions: DataFrame, scored: DataFrame, hours: int = 24) -> DataFrame:
    """Each admission's latest score of every component from more than ``hours`` before it began.

    ``scored`` may hold labs of any admission of the patient, or of none. Labs
    charted together count by their worst score. An admission begins at the
    earliest of its admittimes. A component without an earlier lab is null.

    Admissions and chart times of a patient share one time line, and each
    admission takes what was last seen there, so no admission is paired with labs.
    """
    starts = admissions.groupBy(*ADMISSION).agg((F.min("admittime") - F.make_dt_interval(F.lit(0), F.lit(hours))).alias("_time"))
    draws = component_maxima(scored, ["subject_id", "charttime"]).withColumnRenamed("charttime", "_time").withColumn("_is_lab", F.lit(1))
    line = starts.where("_time IS NOT NULL").withColumn("_is_lab", F.lit(0)).unionByName(draws, allowMissingColumns=True)
    # At equal times the admission comes first: a lab exactly that old is too late.
    so_far = "PARTITION BY subject_id ORDER BY _time, _is_lab ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    seen = line.withColumns({c: F.expr(f"last({c}, true) OVER ({so_far})") for c in SCORE_COLUMNS})
    return seen.where("_is_lab = 0").select(*ADMISSION, *SCORE_COLUMNS)


def sepsis_acute_rise(
    stays: DataFrame, worst: DataFrame, baseline: DataFrame, infected: DataFrame, rise: int = 2
) -> DataFrame:
    """Distinct stays with the rise of their organ score over the patient's baseline, flagged if infected and at least ``rise``.

    Only components scored during the admission have a baseline, and one
    without an earlier lab is zero, so a missing history counts as health.
    """
    before = baseline.select(*ADMISSION, *[F.col(c).alias(f"_before_{c}") for c in SCORE_COLUMNS])
    flagged = infected.select(*ADMISSION).distinct().withColumn("_infected", F.lit(1))
    rows = stays.select(*ADMISSION, "stay_id").distinct()
    for table in (worst, before, flagged):
        rows = rows.join(table, ADMISSION, "left")
    at_start = sum((F.when(F.col(c).isNotNull(), F.coalesce(f"_before_{c}", F.lit(0))).otherwise(0) for c in SCORE_COLUMNS), F.lit(0))
    scores = rows.select(
        *ADMISSION,
        "stay_id",
        total_score().alias("total_sofa_score"),
        at_start.cast("int").alias("baseline_score"),
        F.coalesce("_infected", F.lit(0)).cast("int").alias("infection_flag"),
    ).withColumn("score_rise", F.col("total_sofa_score") - F.col("baseline_score"))
    acute = (F.col("infection_flag") == 1) & (F.col("score_rise") >= rise)
    return scores.select(
        *ADMISSION, "stay_id", "total_sofa_score", "baseline_score", "score_rise", "infection_flag", acute.cast("int").alias("acute_sepsis_flag")
    )
