"""Time helpers for wall-clock (time-zone free) clinical timestamps.

All clinical times are ``timestamp_ntz``. These helpers never go through the
session time zone, so results do not depend on where the job runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_TEXT_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
EXACT_TEXT_PATTERN = SECOND_TEXT_PATTERN.replace(r"\z", r"(?:\.[0-9]{1,6})?\z")


def _minute_origin() -> Column:
    # A minute boundary earlier than any clinical time; minute counts from it
    # are floor divisions, so differences count minute boundaries crossed.
    return F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")


def minute_index(ts: Column) -> Column:
    """Whole minutes from a fixed origin to ``ts`` cut down to the minute."""
    since = ts - _minute_origin()
    days, hours, minutes = (F.extract(F.lit(part), since).cast("bigint") for part in ("DAY", "HOUR", "MINUTE"))
    return (days * 24 + hours) * 60 + minutes


def minute_distance(a: Column, b: Column) -> Column:
    """Absolute number of minute boundaries between two times.

    Both sides are cut down to the minute first, so 10:00:59 to 10:01:00 is 1.
    """
    return F.abs(minute_index(b) - minute_index(a))


def parse_second_text(text: Column) -> Column:
    """Time from a text of exactly 'YYYY-MM-DD HH:MM:SS'; null if not a valid time."""
    return F.when(text.rlike(SECOND_TEXT_PATTERN), text.try_cast("timestamp_ntz"))


def parse_exact_text(text: Column) -> Column:
    """Time from 'YYYY-MM-DD HH:MM:SS' with up to six more digits for fractions of a second; null if not a valid time."""
    return F.when(text.rlike(EXACT_TEXT_PATTERN), text.try_cast("timestamp_ntz"))


def parse_time_prefix(text: Column) -> Column:
    """Time from the first 19 characters of a text, as the graph loader reads times."""
    return parse_second_text(F.substring(text, 1, 19))


def cut_to_second(ts: Column) -> Column:
    """Drops fractional seconds, as a 'YYYY-MM-DD HH:MM:SS' text round trip does."""
    return parse_time_prefix(ts.cast("string"))


def within_hours(ts: Column, start: Column, hours: int) -> Column:
    """start <= ts <= start + hours, both ends included; null start matches nothing."""
    return (ts >= start) & (ts <= start + F.make_dt_interval(F.lit(0), F.lit(hours)))
