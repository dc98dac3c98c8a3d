"""Score bands, minute distances, time windows and alert text on small hand-made rows."""

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from icuflow.functions import scoring
from icuflow.functions.alerts import alert_message, alert_payload
from icuflow.functions.times import cut_to_second, minute_distance, parse_time_prefix, within_hours

BANDS = [
    ("renal_creatinine", [(1.19, 0), (1.2, 1), (1.99, 1), (2.0, 2), (3.49, 2), (3.5, 3), (4.99, 3), (5.0, 4), (12.0, 4)]),
    ("liver_bilirubin", [(1.19, 0), (1.2, 1), (2.0, 2), (5.99, 2), (6.0, 3), (11.99, 3), (12.0, 4)]),
    ("coag_platelets", [(150.0, 0), (149.99, 1), (100.0, 1), (99.9, 2), (50.0, 2), (49.9, 3), (20.0, 3), (19.9, 4), (0.0, 4)]),
    ("resp_pao2", [(400.0, 0), (399.0, 1), (300.0, 1), (299.0, 2), (200.0, 2), (199.0, 3), (100.0, 3), (99.0, 4)]),
]


@pytest.mark.parametrize("component,cases", BANDS)
def test_band_edges_include_lower_bound(spark, component, cases):
    df = spark.createDataFrame([(component, v, s) for v, s in cases], "c string, v double, expected int")
    rows = df.select(scoring.sofa_score(F.col("c"), F.col("v")).alias("got"), "expected", "v").collect()
    for r in rows:
        assert r.got == r.expected, (component, r.v)


def test_nan_ranks_above_every_number(spark):
    df = spark.createDataFrame([(c, math.nan) for c in scoring.SOFA_ITEMS], "c string, v double")
    got = {r.c: r.s for r in df.select("c", scoring.sofa_score(F.col("c"), F.col("v")).alias("s")).collect()}
    assert got == {"renal_creatinine": 4, "liver_bilirubin": 4, "coag_platelets": 0, "resp_pao2": 0}


def test_unknown_component_and_null_value_score_null(spark):
    df = spark.createDataFrame([("other", 1.0), ("renal_creatinine", None)], "c string, v double")
    assert [r.s for r in df.select(scoring.sofa_score(F.col("c"), F.col("v")).alias("s")).collect()] == [None, None]


def test_scores_are_monotone_in_value(spark):
    values = [x / 4 for x in range(0, 2000)]
    df = spark.createDataFrame([(c, v) for c in scoring.SOFA_ITEMS for v in values], "c string, v double")
    rows = df.select("c", "v", scoring.sofa_score(F.col("c"), F.col("v")).alias("s")).orderBy("c", "v").collect()
    by_component = {}
    for r in rows:
        by_component.setdefault(r.c, []).append(r.s)
    for c, scores in by_component.items():
        rising = c in ("renal_creatinine", "liver_bilirubin")
        pairs = list(zip(scores, scores[1:]))
        assert all((b >= a) if rising else (b <= a) for a, b in pairs), c


def test_component_labels(spark):
    items = [(i,) for i in scoring.sofa_item_ids()] + [(50000,)]
    got = [r.c for r in spark.createDataFrame(items, "i bigint").select(scoring.component_label(F.col("i")).alias("c")).collect()]
    assert got == [c for c, ids in scoring.SOFA_ITEMS.items() for _ in ids] + [None]


def test_minute_distance_counts_boundaries(spark):
    t = dt.datetime
    rows = [
        (t(2100, 1, 1, 10, 0, 59), t(2100, 1, 1, 10, 1, 0), 1),
        (t(2100, 1, 1, 10, 0, 0), t(2100, 1, 1, 10, 0, 59, 999999), 0),
        (t(2100, 1, 1, 10, 5, 30), t(2100, 1, 1, 10, 0, 0), 5),
        (t(2100, 1, 1, 23, 59, 59), t(2100, 1, 2, 0, 0, 0), 1),
    ]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz, expected long")
    for r in df.select(minute_distance(F.col("a"), F.col("b")).alias("d"), "expected").collect():
        assert r.d == r.expected


def test_first_day_window_includes_both_ends(spark):
    start = dt.datetime(2100, 1, 1, 8, 0, 0)
    cases = [
        (start - dt.timedelta(seconds=1), False),
        (start, True),
        (start + dt.timedelta(hours=24), True),
        (start + dt.timedelta(hours=24, seconds=1), False),
    ]
    df = spark.createDataFrame([(start, c, e) for c, e in cases] + [(None, start, None)], "s timestamp_ntz, c timestamp_ntz, e boolean")
    for r in df.select(within_hours(F.col("c"), F.col("s"), 24).alias("w"), "e").collect():
        assert r.w == r.e


def test_time_text_parsing(spark):
    df = spark.createDataFrame(
        [("2100-02-28 10:00:00.123456",), ("2100-02-30 10:00:00",), ("2100-02-28T10:00:00",), ("bad",), (None,)], "t string"
    )
    got = [r.p for r in df.select(parse_time_prefix(F.col("t")).alias("p")).collect()]
    assert got == [dt.datetime(2100, 2, 28, 10, 0, 0), None, None, None, None]
    one = spark.createDataFrame([(dt.datetime(2100, 1, 1, 1, 2, 3, 456789),)], "t timestamp_ntz")
    assert one.select(cut_to_second(F.col("t"))).first()[0] == dt.datetime(2100, 1, 1, 1, 2, 3)


def test_alert_message_prints_none_for_nulls(spark):
    row = (5, 7, 3, "resp_pao2", None, "EMERGENCY ROOM ")
    df = spark.createDataFrame(
        [row], "labevent_id bigint, subject_id bigint, sofa_score int, component string, admission_type string, admission_location string"
    )
    out = df.select(alert_message().alias("m")).select("m", alert_payload(F.col("m")).alias("p")).first()
    assert out.m == (
        "Sepsis Alert: LABEVENT_ID=5 | SUBJECT_ID=7 | SOFA_SCORE=3 | COMPONENT=resp_pao2 | "
        "ADMISSION_TYPE=None | ADMISSION_LOCATION=EMERGENCY ROOM "
    )
    assert json.loads(out.p) == {"text": out.m}


def test_minute_distance_ignores_the_session_zone(spark):
    # In New York, clocks skipped from 02:00 to 03:00 on this day.
    times = spark.sql("SELECT TIMESTAMP_NTZ'2024-03-10 01:30:59' AS a, TIMESTAMP_NTZ'2024-03-10 03:30:00' AS b")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            assert times.select(minute_distance(F.col("a"), F.col("b"))).first()[0] == 120
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
