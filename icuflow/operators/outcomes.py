"""What follows an ICU admission once the patient has left the hospital alive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ADMISSION = ["subject_id", "hadm_id"]


def discharge_outcomes(stays: DataFrame, admissions: DataFrame, patients: DataFrame, candidates: DataFrame) -> DataFrame:
    """Readmission within 30 days and death within 365 days of each ICU admission that ended alive, with its sepsis flag.

    An admission's latest dischtime counts. Any other admission of the patient
    is a readmission, with or without an ICU stay. Discharges and admissions
    share one time line for each patient, so admissions are never paired.
    """
    month = F.make_dt_interval(F.lit(30))
    starts = admissions.select(*ADMISSION, "admittime").distinct()
    ended = admissions.groupBy(*ADMISSION).agg(F.max("dischtime").alias("dischtime"), F.count("deathtime").alias("_deaths"))
    ended = ended.where("_deaths = 0").join(stays, ADMISSION, "left_semi").select(*ADMISSION, "dischtime")

    line = starts.withColumnRenamed("admittime", "_time").withColumn("_starts", F.lit(1)).unionByName(
        ended.select(*ADMISSION, F.col("dischtime").alias("_time"), F.lit(0).alias("_starts"))
    )
    ahead = "PARTITION BY subject_id ORDER BY _time RANGE BETWEEN CURRENT ROW AND INTERVAL '30' DAYS FOLLOWING"
    following = line.withColumn("_following", F.expr(f"sum(_starts) OVER ({ahead})")).where("_starts = 0")
    # Records that start an admission after its own end are no readmission.
    own = ended.join(starts, ADMISSION).where(F.col("admittime").between(F.col("dischtime"), F.col("dischtime") + month))
    own = own.groupBy(*ADMISSION).agg(F.count(F.lit(1)).alias("_own"))

    deaths = patients.groupBy("subject_id").agg(F.collect_set(F.to_date("dod")).alias("_deaths"))
    flags = candidates.groupBy(*ADMISSION).agg(F.max("sepsis_candidate_flag").alias("sepsis_candidate_flag"))
    rows = ended.join(following.select(*ADMISSION, "_following"), ADMISSION).join(own, ADMISSION, "left")
    rows = rows.join(flags, ADMISSION, "left").join(deaths, "subject_id", "left")
    left = F.to_date("dischtime")
    died = F.exists("_deaths", lambda day: day.between(left, F.date_add(left, 365)))
    return rows.select(
        *ADMISSION,
        "dischtime",
        "sepsis_candidate_flag",
        (F.col("_following") > F.coalesce("_own", F.lit(0))).cast("int").alias("readmitted_30d"),
        F.coalesce(died, F.lit(False)).cast("int").alias("died_1y"),
    )
