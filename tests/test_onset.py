"""Onset and hourly scores against a direct computation over small random stays and labs."""

import datetime as dt
import random

from icuflow.functions.scoring import COMPONENT_COLUMNS
from icuflow.operators.onset import hourly_organ_scores, sepsis_onset

START = dt.datetime(2120, 1, 1)
DAY = dt.timedelta(hours=24)


def made_up_records(seed):
    """Stays and labs on a grid of quarter hours, so that many labs lie exactly on the ends of a window."""
    rng = random.Random(seed)

    def time(hours):
        return START + dt.timedelta(minutes=15 * rng.randrange(4 * hours))

    stays = [(a, a, i, *sorted([time(90), time(90)])) for i, a in enumerate(rng.choices(range(12), k=20))]
    stays += [stays[0], (1, 1, 90, None, time(90)), (1, 1, 91, time(90), None), (2, 2, 92, START + DAY, START)]
    labs = [(a, a, rng.choice(list(COMPONENT_COLUMNS)), time(100), rng.choice([0, 0, 1, 1, 2, 4])) for a in rng.choices(range(12), k=60)]
    return stays, labs + labs[:5]


def tables(spark, seed):
    stays, labs = made_up_records(seed)
    return (
        stays,
        labs,
        spark.createDataFrame(stays, "subject_id long, hadm_id long, stay_id long, intime timestamp_ntz, outtime timestamp_ntz"),
        spark.createDataFrame(labs, "subject_id long, hadm_id long, sofa_component string, charttime timestamp_ntz, sofa_score int"),
    )


def scores_at(labs, subject, time):
    recent = [(c, score) for s, _, c, t, score in labs if s == subject and time - DAY <= t <= time]
    return [max((score for c, score in recent if c == component), default=None) for component in COMPONENT_COLUMNS]


def test_onset_is_the_first_time_at_the_threshold(spark):
    for seed in range(3):
        stays, labs, stay_table, lab_table = tables(spark, seed)
        infected = [(a, a) for a in range(0, 12, 2)]
        expected = set()
        for stay in set(stays):
            subject, _, _, start, end = stay
            if (subject, subject) in infected and start and end:
                times = sorted(t for s, _, _, t, _ in labs if s == subject and start <= t <= end)
                reached = [(t, total) for t in times if (total := sum(s or 0 for s in scores_at(labs, subject, t))) >= 2]
                expected |= {(*stay, *reached[0])} if reached else set()
        found = sepsis_onset(stay_table, lab_table, spark.createDataFrame(infected * 2, "subject_id long, hadm_id long")).collect()
        assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_every_hour_of_a_stay_has_its_scores(spark):
    stays, labs, stay_table, lab_table = tables(spark, 7)
    expected = set()
    for stay in set(stays):
        time, hour = stay[3], 0
        while time and stay[4] and time <= stay[4]:
            scores = scores_at(labs, stay[0], time)
            expected.add((*stay, hour, time, *scores, sum(s or 0 for s in scores)))
            time, hour = time + dt.timedelta(hours=1), hour + 1
    found = hourly_organ_scores(stay_table, lab_table).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
