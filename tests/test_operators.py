"""Operator edge cases on small hand-made tables."""

import datetime as dt

from pyspark.sql import functions as F

from icuflow.operators import cohort, incremental, star
from icuflow.plans import jobs

T0 = dt.datetime(2100, 1, 1, 10, 0, 0)


def stays(spark, rows):
    return spark.createDataFrame(
        rows, "stay_sk string, stay_id bigint, subject_id bigint, hadm_id bigint, intime timestamp_ntz, outtime timestamp_ntz"
    )


def labs(spark, rows):
    return spark.createDataFrame(rows, "labevent_id bigint, subject_id bigint, hadm_id bigint, charttime timestamp_ntz")


def test_nearest_stay_ties_nulls_and_misses(spark):
    s = stays(
        spark,
        [
            ("a", 11, 1, 100, T0 - dt.timedelta(minutes=30), None),
            ("b", 12, 1, 100, T0 + dt.timedelta(minutes=30), None),
            ("c", 13, 1, 100, None, None),
            ("d", 21, 2, 200, None, None),
            ("e", 22, 2, 200, T0 + dt.timedelta(days=40), None),
        ],
    )
    l = labs(spark, [(1, 1, 100, T0), (2, 2, 200, T0), (3, 3, 300, T0), (4, 1, 100, T0 + dt.timedelta(minutes=31))])
    got = {r.labevent_id: (r.stay_id, r.distance_minutes) for r in star.nearest_stay(l, s).collect()}
    assert got == {1: (11, 30), 2: (22, 40 * 24 * 60), 3: (None, None), 4: (12, 1)}


def test_nearest_stay_is_chosen_over_all_rows_of_an_id(spark):
    s = stays(spark, [("a", 11, 1, 100, T0, None), ("b", 12, 1, 101, T0 + dt.timedelta(hours=5), None)])
    l = labs(spark, [(1, 1, 100, T0 + dt.timedelta(hours=3)), (1, 1, 101, T0 + dt.timedelta(hours=5, minutes=1))])
    assert [(r.stay_id, r.distance_minutes) for r in star.nearest_stay(l, s).collect()] == [(12, 1)]


def test_shared_codes_count_patients_above_the_lowest(spark):
    pairs = spark.createDataFrame([(1, "A"), (2, "A"), (3, "A"), (3, "B"), (4, "B"), (5, "C")], "subject_id bigint, icd_code string")
    assert cohort.count_sharing_lower_id(pairs).first()[0] == 3
    assert cohort.count_sharing_lower_id(pairs.limit(0)).first()[0] == 0


def test_first_day_weights_by_infection_rows(spark):
    c = spark.createDataFrame([(1, 10, 100, T0)], "subject_id bigint, stay_id bigint, hadm_id bigint, intime timestamp_ntz")
    inf = spark.createDataFrame([(1, 100), (1, 100)], "subject_id bigint, hadm_id bigint")
    scored = spark.createDataFrame([(5, 1, 100, T0 + dt.timedelta(hours=1), 1)], "labevent_id bigint, subject_id bigint, hadm_id bigint, charttime timestamp_ntz, sofa_score int")
    assert [tuple(r) for r in cohort.first_day_sepsis(c, inf, scored).collect()] == [(1, 10, 2)]
    assert cohort.first_day_sepsis(c, inf, scored, weighted=False).count() == 0


CLEAN = (
    "labevent_id bigint, subject_id bigint, valuenum double"
)


def test_upsert_replaces_by_id_and_is_idempotent(spark):
    current = spark.createDataFrame([(1, 1, 1.0), (1, 1, 1.0), (2, 1, 2.0), (None, 1, 3.0)], CLEAN)
    batch = spark.createDataFrame(
        [
            (1, 1, 9.0, T0, "b.csv", 1),
            (1, 1, 8.0, T0, "a.csv", 5),
            (1, 1, 7.0, T0, "b.csv", 2),
            (3, 1, 4.0, T0, "a.csv", 1),
            (None, 1, 5.0, T0, "a.csv", 2),
        ],
        CLEAN + ", arrived_at timestamp_ntz, path string, record_no bigint",
    )
    merged = incremental.upsert_lab_batch(current, batch)
    rows = sorted((r.labevent_id or 0, r.valuenum) for r in merged.collect())
    assert rows == [(0, 3.0), (0, 5.0), (1, 7.0), (2, 2.0), (3, 4.0)]
    replay = incremental.upsert_lab_batch(current, batch)
    assert sorted((r.labevent_id or 0, r.valuenum) for r in replay.collect()) == rows
    again = incremental.upsert_lab_batch(merged, batch).where("labevent_id is not null")
    assert sorted((r.labevent_id, r.valuenum) for r in again.collect()) == [r for r in rows if r[0]]


def test_approximate_counts_within_five_percent(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    approx = {r.icd_code: r.patients_estimate for r in jobs.approx_infected_patients_by_code(spark, data_dir).collect()}
    exact = {
        r.icd_code: r.n
        for r in jobs.infection_diagnoses(spark, data_dir).groupBy("icd_code").agg(F.count_distinct("subject_id").alias("n")).collect()
    }
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_sample_cohorts_are_nested_prefixes(spark, data_root):
    rows = jobs.sample_cohort(spark, f"{data_root}/sf0.01").collect()
    by_size = {}
    for r in rows:
        by_size.setdefault(r.cohort_size, []).append(r.subject_id)
    sizes = sorted(by_size)
    for small, big in zip(sizes, sizes[1:]):
        assert set(by_size[small]) <= set(by_size[big])
        assert sorted(by_size[small]) == sorted(by_size[big])[: len(by_size[small])]
