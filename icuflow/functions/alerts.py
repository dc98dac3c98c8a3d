"""Alert message text and its JSON payload."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fields of the alert text, in order, with the label printed before each.
ALERT_FIELDS = (
    ("LABEVENT_ID", "labevent_id"),
    ("SUBJECT_ID", "subject_id"),
    ("SOFA_SCORE", "sofa_score"),
    ("COMPONENT", "component"),
    ("ADMISSION_TYPE", "admission_type"),
    ("ADMISSION_LOCATION", "admission_location"),
)


def _shown(col: Column) -> Column:
    # Numbers print in plain decimal, strings verbatim, nulls as None.
    return F.coalesce(col.cast("string"), F.lit("None"))


def alert_message(prefix: str = "Sepsis Alert: ") -> Column:
    """'Sepsis Alert: LABEVENT_ID=.. | SUBJECT_ID=.. | ... | ADMISSION_LOCATION=..'."""
    parts: list[Column] = [F.lit(prefix)]
    for i, (label, column) in enumerate(ALERT_FIELDS):
        parts.append(F.lit((" | " if i else "") + label + "="))
        parts.append(_shown(F.col(column)))
    return F.concat(*parts)


def alert_payload(message: Column) -> Column:
    """JSON object text whose only key is "text"."""
    return F.to_json(F.struct(message.alias("text")))
