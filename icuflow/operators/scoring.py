"""Grading organ-score labs 0 to 4."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from icuflow.functions.scoring import sofa_score

SCORED_LAB_COLUMNS = [
    "labevent_id",
    "subject_id",
    "hadm_id",
    "itemid",
    "sofa_component",
    "charttime",
    "valuenum",
    "valueuom",
    "flag",
    "sofa_score",
]


def score_sofa_labs(clean_labs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One scored row per clean organ-score lab with a labevent_id; repeats kept.

    ``carry`` names extra columns (such as a record's origin) passed through.
    """
    return clean_labs.where(F.col("labevent_id").isNotNull()).select(
        "labevent_id",
        "subject_id",
        "hadm_id",
        "itemid",
        "sofa_component",
        "charttime",
        "valuenum",
        "valueuom",
        "flag",
        sofa_score(F.col("sofa_component"), F.col("valuenum")).alias("sofa_score"),
        *carry,
    )
