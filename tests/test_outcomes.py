"""Readmission and death after discharge on made-up admissions that lie exactly on the limits."""

import datetime as dt

from icuflow.operators.outcomes import discharge_outcomes

LEFT = dt.datetime(2120, 1, 1, 12)


def days(n):
    return LEFT + dt.timedelta(days=n)


def test_outcomes_count_both_ends_of_their_window(spark):
    minute = 1 / 1440
    admissions = [
        (1, 10, days(-5), LEFT, None), (1, 11, days(30), days(31), None), (1, 12, days(61 + minute), days(70), days(70)),
        (2, 20, days(-5), days(-1), None), (2, 20, days(1), LEFT, None), (3, 30, days(-5), LEFT, None), (3, 31, LEFT, days(2), None),
        (4, 40, days(-5), LEFT, None), (4, 40, days(-5), LEFT, days(0)),
    ]
    stays = [(s, h) for s, h, *_ in admissions if h != 31]
    patients = [(1, days(31 + 365)), (1, None), (2, days(366)), (3, days(-1))]
    flags = [(s, h, h % 2) for s, h in stays] * 2
    found = discharge_outcomes(
        spark.createDataFrame(stays, "subject_id long, hadm_id long"),
        spark.createDataFrame(admissions, "subject_id long, hadm_id long, admittime timestamp_ntz, dischtime timestamp_ntz, deathtime timestamp_ntz"),
        spark.createDataFrame(patients, "subject_id long, dod timestamp_ntz"),
        spark.createDataFrame(flags, "subject_id long, hadm_id long, sepsis_candidate_flag int"),
    )
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, 10, LEFT, 0, 1, 0), (1, 11, days(31), 1, 0, 1), (2, 20, LEFT, 0, 0, 0), (3, 30, LEFT, 0, 1, 0)
    ]
