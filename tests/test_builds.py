"""Whole builds: the benchmark comparison and the scheduled refresh."""

import datetime as dt
import json

from pyspark.sql import functions as F

from icuflow.plans import builds, jobs
from icuflow.sources.store import TableStore


def test_compare_cohort_answers_on_a_cohort_holding_everyone(spark, tmp_path, data_root):
    data_dir = f"{data_root}/sf0.001"
    subjects = jobs.icu_cohort(spark, data_dir).select("subject_id").distinct().count()
    assert subjects <= 5000
    store = TableStore(spark, str(tmp_path / "layers"))
    rows = builds.compare_cohort_answers(spark, data_dir, store).collect()
    assert len(rows) == 32
    got = {(r.query, r.side): r.result for r in rows if r.cohort_size == 5000}
    expected = {
        ("q1", "table"): jobs.first_day_sepsis(spark, data_dir).count(),
        ("q2", "table"): jobs.shared_critical_patients(spark, data_dir).first()[0],
        ("q3", "table"): jobs.infected_without_labs(spark, data_dir).first()[0],
        ("q4", "table"): jobs.lab_stats_by_gender(spark, data_dir).agg(F.sum("total_labs")).first()[0],
        ("q1", "graph"): jobs.graph_first_day_sepsis(spark, data_dir).count(),
        ("q2", "graph"): jobs.graph_shared_critical_patients(spark, data_dir).first()[0],
        ("q3", "graph"): jobs.graph_infected_without_labs(spark, data_dir).first()[0],
        ("q4", "graph"): jobs.graph_lab_stats_by_gender(spark, data_dir).agg(F.sum("total_labs")).first()[0],
    }
    assert got == expected
    for r in rows:
        other = next(o for o in rows if (o.query, o.cohort_size) == (r.query, r.cohort_size) and o.side != r.side)
        assert r.agree == int(r.result == other.result)
    timings = store.read(builds.GOLD, "cohort_benchmark")
    assert timings.where(F.col("elapsed_seconds") >= 0).count() == 32


def test_refresh_stamps_one_time_and_fills_the_outbox(spark, tmp_path, data_root):
    data_dir = f"{data_root}/sf0.001"
    store = TableStore(spark, str(tmp_path / "layers"))
    as_of = dt.datetime(2030, 5, 6, 7, 8, 9, tzinfo=dt.timezone.utc)
    fact = builds.refresh_star_schema(spark, data_dir, store, as_of)
    stamps = set()
    for name in ("dim_patient", "dim_admission", "dim_stay", "dim_lab_component", "fact_sofa_lab"):
        table = store.read(builds.GOLD, name)
        stamps |= {tuple(r) for r in table.select("created_at", "updated_at").distinct().collect()}
    assert len(stamps) == 1
    (created, updated), = stamps
    assert created == updated
    assert fact.count() == jobs.score_sofa_labs(spark, data_dir).count()
    outbox = store.read(builds.OUTBOX, "alert_payloads").collect()
    assert len(outbox) == 50
    assert all(json.loads(r.payload) == {"text": r.message} for r in outbox)
