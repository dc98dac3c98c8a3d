"""Alert selection and payloads over scored labs, or the fact built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from icuflow.functions.alerts import alert_message, alert_payload

ALERT_COLUMNS = ["labevent_id", "subject_id", "sofa_score", "admission_location", "admission_type", "component"]


def _top_alerts(labs: DataFrame, dim_admission: DataFrame, k: int) -> DataFrame:
    # dim_admission has one row per hadm_id, so the join cannot change
    # the row count: take the k highest ids first (a per-partition top-k
    # followed by one small merge) and join only those k rows.
    top = labs.orderBy(F.desc("labevent_id")).limit(k)
    adm = dim_admission.select("hadm_id", "admission_location", "admission_type")
    joined = top.join(adm, "hadm_id", "left")
    return joined.select(
        "labevent_id",
        "subject_id",
        "sofa_score",
        "admission_location",
        "admission_type",
        F.col("sofa_component").alias("component"),
    )


def latest_alerts(labs: DataFrame, dim_admission: DataFrame, min_score: int = 2, k: int = 50) -> DataFrame:
    """The k labs with the highest labevent_id among those scoring at least ``min_score``.

    'Latest' means highest id, not latest time. The selection has no memory:
    rerunning on the same data selects the same rows again.
    """
    return _top_alerts(labs.where(F.col("sofa_score") >= min_score), dim_admission, k)


def infection_gated_alerts(
    labs: DataFrame, dim_admission: DataFrame, infected: DataFrame, min_score: int = 2, k: int = 50
) -> DataFrame:
    """As :func:`latest_alerts`, but only labs of infected admissions qualify (gate before the cut)."""
    gated = labs.where(F.col("sofa_score") >= min_score).join(
        infected.select("subject_id", "hadm_id"), ["subject_id", "hadm_id"], "left_semi"
    )
    return _top_alerts(gated, dim_admission, k)


def alert_payloads(alerts: DataFrame) -> DataFrame:
    """Each alert as its message text and a JSON payload ``{"text": message}``."""
    with_message = alerts.withColumn("message", alert_message())
    return with_message.select("labevent_id", "message", alert_payload(F.col("message")).alias("payload"))


ADMISSION = ["subject_id", "hadm_id"]


def alert_episodes(labs: DataFrame, infected: DataFrame, min_score: int = 2, hours: int = 24) -> DataFrame:
    """The alerting labs of each admission, grouped into episodes with at most ``hours`` from one lab to the next.

    Only an admission's distinct chart times are put in order; its labs then
    find their episode by chart time, so those of a very long admission stay
    spread over many tasks.
    """
    alerting = labs.where(F.col("sofa_score") >= min_score)
    by_time = "PARTITION BY subject_id, hadm_id ORDER BY charttime"
    times = alerting.select(*ADMISSION, "charttime").distinct()
    times = times.withColumn("_before", F.expr(f"lag(charttime) OVER ({by_time})"))
    continues = F.col("charttime") <= F.col("_before") + F.make_dt_interval(F.lit(0), F.lit(hours))
    times = times.withColumn("_first", F.when(continues, None).otherwise(F.col("charttime")))
    times = times.select(*ADMISSION, "charttime", F.expr(f"last(_first, true) OVER ({by_time})").alias("started_at"))
    episode = [*ADMISSION, "started_at"]
    by_id = alerting.join(times, [*ADMISSION, "charttime"]).groupBy(*episode, "labevent_id").agg(
        F.max("charttime").alias("ended_at"), F.max("sofa_score").alias("worst_score"), F.collect_set("sofa_component").alias("_components")
    )
    episodes = by_id.groupBy(*episode).agg(
        F.max("ended_at").alias("ended_at"),
        F.count("labevent_id").alias("alerts"),
        F.max("worst_score").alias("worst_score"),
        F.array_join(F.array_sort(F.array_distinct(F.flatten(F.collect_set("_components")))), ",").alias("components"),
    )
    flagged = infected.select(*ADMISSION).distinct().withColumn("_infected", F.lit(1))
    return episodes.join(flagged, ADMISSION, "left").select(
        *episode, "ended_at", "alerts", "worst_score", "components", F.coalesce("_infected", F.lit(0)).cast("int").alias("infection_flag")
    )


def alert_retractions(labs: DataFrame, corrections: DataFrame, min_score: int = 2) -> DataFrame:
    """Alerted labs whose correction scores below ``min_score``: their old and new score and the new value.

    ``corrections`` holds the scored version that replaced each corrected lab.
    Labs without a correction, or whose correction still alerts, are absent.
    """
    harmless = corrections.where(F.col("sofa_score") < min_score)
    alerted = labs.where(F.col("sofa_score") >= min_score).join(harmless.select("labevent_id"), "labevent_id", "left_semi")
    alerted = alerted.groupBy("labevent_id").agg(F.max("sofa_score").alias("old_sofa_score"))
    return harmless.join(alerted, "labevent_id").select(
        "labevent_id",
        *ADMISSION,
        F.col("sofa_component").alias("component"),
        "old_sofa_score",
        F.col("sofa_score").alias("new_sofa_score"),
        F.col("valuenum").alias("new_valuenum"),
    )
