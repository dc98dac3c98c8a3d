"""Rewritten cohort queries equal brute-force Python on random small tables."""

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from icuflow.operators import cohort, star

T0 = dt.datetime(2100, 1, 1)
COHORT = "subject_id bigint, hadm_id bigint, stay_id bigint, intime timestamp_ntz, gender string"
INFECTIONS = "subject_id bigint, hadm_id bigint, icd_code string"
SCORED = "labevent_id bigint, subject_id bigint, hadm_id bigint, itemid bigint, charttime timestamp_ntz, sofa_score int"

cohort_rows = st.lists(
    st.tuples(
        st.integers(1, 4),
        st.integers(1, 5),
        st.integers(1, 6),
        st.one_of(st.none(), st.integers(0, 60).map(lambda h: T0 + dt.timedelta(hours=h))),
        st.sampled_from(["F", "M", None]),
    ),
    max_size=10,
)
infection_rows = st.lists(st.tuples(st.integers(1, 4), st.integers(1, 5), st.sampled_from(["A", "B", "C"])), max_size=8)
lab_rows = st.lists(
    st.tuples(
        st.integers(1, 30),
        st.integers(1, 4),
        st.integers(1, 5),
        st.integers(0, 100).map(lambda h: T0 + dt.timedelta(hours=h, seconds=h % 2)),
        st.integers(0, 4),
    ),
    max_size=25,
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def in_day(t, start):
    return start is not None and start <= t <= start + dt.timedelta(hours=24)


@SETTINGS
@given(cohort_rows, infection_rows, lab_rows)
def test_first_day_sepsis_equals_brute_force(spark, c, i, l):
    cdf = spark.createDataFrame(c, COHORT)
    idf = spark.createDataFrame(i, INFECTIONS)
    ldf = spark.createDataFrame([(a, b, h, 50912, t, s) for a, b, h, t, s in l], SCORED)
    for weighted in (True, False):
        totals = defaultdict(int)
        for subject, hadm, stay, intime, _ in c:
            rows = sum(1 for _, h, _ in i if h == hadm)
            weight = rows if weighted else min(rows, 1)
            for _, _, lh, t, score in l:
                if lh == hadm and in_day(t, intime):
                    totals[(subject, stay)] += score * weight
        expected = {k: v for k, v in totals.items() if v >= 2}
        got = {(r.subject_id, r.stay_id): r.total_24hr_sofa for r in cohort.first_day_sepsis(cdf, idf, ldf, weighted).collect()}
        assert got == expected


@SETTINGS
@given(cohort_rows, infection_rows, lab_rows)
def test_cohort_counts_equal_brute_force(spark, c, i, l):
    cdf = spark.createDataFrame(c, COHORT)
    idf = spark.createDataFrame(i, INFECTIONS)
    ldf = spark.createDataFrame([(a, b, h, 50912, t, s) for a, b, h, t, s in l], SCORED)
    critical = {h for _, _, h, _, s in l if s == 4}
    pairs = {(s, k) for s, h, _, _, _ in c for _, ih, k in i if ih == h and h in critical}
    matched = {s for s, k in pairs if any(k2 == k and s2 < s for s2, k2 in pairs)}
    assert cohort.shared_critical_patients(cdf, idf, ldf).first()[0] == len(matched)
    infected = {h for _, h, _ in i}
    with_labs = {h for _, _, h, _, _ in l}
    missing = {s for s, h, _, _, _ in c if h in infected and h not in with_labs}
    assert cohort.infected_without_labs(cdf, idf, ldf).first()[0] == len(missing)
    stats = defaultdict(lambda: [0, 0])
    for _, hadm, _, _, gender in c:
        for _, _, lh, _, score in l:
            if lh == hadm:
                stats[gender][0] += 1
                stats[gender][1] += score
    got = {r.gender: (r.total_labs, round(r.average_sofa, 9)) for r in cohort.lab_stats_by_gender(cdf, ldf).collect()}
    assert got == {g: (n, round(s / n, 9)) for g, (n, s) in stats.items()}


@SETTINGS
@given(cohort_rows, lab_rows)
def test_nearest_stay_keeps_one_row_per_lab(spark, c, l):
    stays = spark.createDataFrame(
        [(f"sk{stay}", stay, s, h, t, None) for s, h, stay, t, _ in c],
        "stay_sk string, stay_id bigint, subject_id bigint, hadm_id bigint, intime timestamp_ntz, outtime timestamp_ntz",
    )
    labs = spark.createDataFrame([(a, b, h, t) for a, b, h, t, _ in l], "labevent_id bigint, subject_id bigint, hadm_id bigint, charttime timestamp_ntz")
    got = {r.labevent_id: r.stay_id for r in star.nearest_stay(labs, stays).collect()}
    expected = {}
    for lab_id in {a for a, _, _, _, _ in l}:
        best = None
        for _, subject, hadm, t, _ in [x for x in l if x[0] == lab_id]:
            for s, h, stay, intime, _ in c:
                if (s, h) != (subject, hadm):
                    continue
                if intime is None:
                    rank = (1, 0, stay)
                else:
                    minutes = abs(int((intime.replace(second=0) - t.replace(second=0)).total_seconds() // 60))
                    rank = (0, minutes, stay)
                best = rank if best is None or rank < best else best
        expected[lab_id] = None if best is None else best[2]
    assert got == expected
