"""Organ scores over time: what the labs of the past day add up to, and when a stay first reaches the sepsis threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from icuflow.operators.summary import SCORE_COLUMNS, component_maxima, total_score

ADMISSION = ["subject_id", "hadm_id"]
STAY = [*ADMISSION, "stay_id", "intime", "outtime"]


def in_past_hours(rows: DataFrame, keys: list[str], time: str, hours: int) -> DataFrame:
    """Replaces each component's score by the worst one of the same keys from ``hours`` earlier up to the row's time, both ends included."""
    frame = f"PARTITION BY {', '.join(keys)} ORDER BY {time} RANGE BETWEEN INTERVAL '{hours}' HOURS PRECEDING AND CURRENT ROW"
    return rows.withColumns({c: F.expr(f"max({c}) OVER ({frame})") for c in SCORE_COLUMNS})


def sepsis_onset(stays: DataFrame, scored: DataFrame, infected: DataFrame, threshold: int = 2, hours: int = 24) -> DataFrame:
    """Infected stays with the time when their organ scores of the past ``hours`` first add up to ``threshold``.

    One row per distinct stay that reaches it between its start and end. Labs
    from before the stay count while they are recent enough; a component without
    a recent lab counts as zero. Stays without a start or an end are absent.
    Labs charted together are reduced to their worst scores first, so an
    admission sends a row for each of its chart times, however many labs it has.
    """
    draws = component_maxima(scored, [*ADMISSION, "charttime"])
    draws = draws.join(infected.select(*ADMISSION).distinct(), ADMISSION, "left_semi")
    scores = in_past_hours(draws, ADMISSION, "charttime", hours).withColumn("score", total_score())
    reached = scores.select(*ADMISSION, "charttime", "score").where(F.col("score") >= threshold)
    during = stays.select(*STAY).distinct().join(reached, ADMISSION).where(F.col("charttime").between(F.col("intime"), F.col("outtime")))
    return during.groupBy(*STAY).agg(F.min("charttime").alias("onset_time"), F.min_by("score", "charttime").alias("onset_score"))


def hourly_organ_scores(stays: DataFrame, scored: DataFrame, hours: int = 24) -> DataFrame:
    """Each component's worst score of the past ``hours`` at every full hour of every distinct stay, from its start to its end.

    Scores are null without a recent lab, and the total counts them as zero.
    Stays without a start or an end, or that end before they start, have no rows.
    """
    stays = stays.select(*STAY).distinct().where("intime <= outtime")
    clock = F.posexplode(F.sequence("intime", F.greatest("intime", "outtime"), F.expr("INTERVAL '1' HOUR"))).alias("hour", "score_time")
    draws = component_maxima(scored, [*ADMISSION, "charttime"]).withColumnRenamed("charttime", "score_time")
    recent = (F.col("score_time") >= F.col("intime") - F.make_dt_interval(F.lit(0), F.lit(hours))) & (F.col("score_time") <= F.col("outtime"))
    labs = stays.join(draws, ADMISSION).where(recent)
    rows = stays.select(*STAY, clock).unionByName(labs, allowMissingColumns=True)
    scores = in_past_hours(rows, STAY, "score_time", hours).where("hour IS NOT NULL")
    return scores.select(*STAY, "hour", "score_time", *SCORE_COLUMNS, total_score().alias("total_score"))
