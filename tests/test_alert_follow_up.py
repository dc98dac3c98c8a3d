"""Alert episodes, retracted alerts and baselines on small made-up labs that lie exactly on the limits."""

import datetime as dt

from icuflow.operators.alerts import alert_episodes, alert_retractions
from icuflow.operators.baseline import baseline_scores
from icuflow.operators.scoring import score_sofa_labs
from icuflow.plans import jobs, loads
from icuflow.sources.store import TableStore

START = dt.datetime(2120, 1, 1)
LABS = "labevent_id long, subject_id long, hadm_id long, sofa_component string, charttime timestamp_ntz, sofa_score int, valuenum double"
RENAL, LIVER = "renal_creatinine", "liver_bilirubin"


def hours(n):
    return START + dt.timedelta(hours=n)


def labs(spark, rows):
    return spark.createDataFrame([(i, s, a, c, hours(t), score, float(score)) for i, s, a, c, t, score in rows], LABS)


def test_episodes_end_after_more_than_a_day_without_alerts(spark):
    rows = [(1, 1, 1, RENAL, 0, 2), (1, 1, 1, RENAL, 0, 2), (2, 1, 1, LIVER, 24, 3), (3, 1, 1, RENAL, 40, 1), (4, 1, 1, RENAL, 48.5, 4)]
    rows += [(5, 1, 2, RENAL, 49, 2), (2, 1, 1, LIVER, 25, 2), (6, 2, 3, RENAL, 0, 1)]
    infected = spark.createDataFrame([(1, 2), (1, 2)], "subject_id long, hadm_id long")
    found = sorted(tuple(r) for r in alert_episodes(labs(spark, rows), infected).collect())
    assert found == [
        (1, 1, hours(0), hours(48.5), 3, 4, f"{LIVER},{RENAL}", 0),
        (1, 2, hours(49), hours(49), 1, 2, RENAL, 1),
    ]
    apart = labs(spark, [row for row in rows if row[4] != 25])
    assert sorted((r.hadm_id, r.started_at, r.alerts) for r in alert_episodes(apart, infected).collect()) == [
        (1, hours(0), 2), (1, hours(48.5), 1), (2, hours(49), 1)
    ]


def test_only_harmless_corrections_retract_an_alert(spark):
    old = labs(spark, [(1, 1, 1, RENAL, 0, 2), (1, 1, 1, RENAL, 0, 4), (2, 1, 1, RENAL, 0, 3), (3, 1, 1, RENAL, 0, 1), (4, 1, 1, RENAL, 0, 4)])
    new = labs(spark, [(1, 7, 8, LIVER, 0, 1), (2, 1, 1, RENAL, 0, 2), (3, 1, 1, RENAL, 0, 0), (5, 1, 1, RENAL, 0, 0)])
    assert [tuple(r) for r in alert_retractions(old, new).collect()] == [(1, 7, 8, LIVER, 4, 1, 1.0)]


def test_baseline_is_the_last_lab_from_more_than_a_day_before(spark):
    rows = [(1, 1, None, RENAL, 0, 1), (2, 1, 9, RENAL, 5, 2), (3, 1, 9, RENAL, 5, 3), (4, 1, 9, RENAL, 6, 4), (5, 1, 9, LIVER, 1, 1)]
    admissions = [(1, 1, hours(30)), (1, 1, hours(90)), (1, 2, hours(24)), (1, 3, None), (2, 4, hours(90))]
    admissions = spark.createDataFrame(admissions, "subject_id long, hadm_id long, admittime timestamp_ntz")
    found = {r.hadm_id: (r.renal_score, r.liver_score) for r in baseline_scores(admissions, labs(spark, rows)).collect()}
    assert found == {1: (3, 1), 2: (None, None), 4: (None, None)}


def test_each_retraction_reaches_the_outbox_once(spark, tmp_path, data_root):
    data_dir, store = f"{data_root}/sf0.01", TableStore(spark, str(tmp_path))
    found = {r.labevent_id: r for r in loads.alert_retractions(spark, data_dir, store).collect()}
    loads.alert_retractions(spark, data_dir, store)
    assert sorted(r.labevent_id for r in store.read("outbox", "alert_retractions").collect()) == sorted(found)

    def worst(scored):
        scores = {}
        for r in scored.select("labevent_id", "sofa_score").collect():
            scores[r.labevent_id] = max(r.sofa_score, scores.get(r.labevent_id, 0))
        return scores

    before = worst(jobs.score_sofa_labs(spark, data_dir))
    after = worst(score_sofa_labs(loads.upsert_lab_batch(spark, data_dir, store)))
    assert {i: r.old_sofa_score for i, r in found.items()} == {i: s for i, s in before.items() if s >= 2 and after[i] < 2}
    assert all(r.new_sofa_score == after[i] for i, r in found.items()) and found
