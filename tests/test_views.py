"""Published analytics views show the tables as they are when the job runs."""

import datetime as dt
import re

from icuflow.plans import jobs
from icuflow.plans.derived import Derived
from icuflow.sources.bronze import LAB_FILE_DROPS_SCHEMA, LABEVENTS_COLUMNS
from icuflow.sources.store import TableStore
from tests.compare import spark_rows


def test_views_follow_changed_input(spark, data_root, tmp_path):
    data_dir = str(tmp_path / "raw")
    for source in ("sf0.001", "odd"):
        for name in ("patients", "admissions", "icustays", "diagnoses_icd", "d_icd_diagnoses", "labevents"):
            spark.read.parquet(f"{data_root}/{source}/{name}.parquet").write.mode("overwrite").parquet(f"{data_dir}/{name}.parquet")
        view = jobs.sepsis_analytics_view(spark, data_dir, "v_test_sepsis")
        candidates = Derived.of(spark, f"{data_root}/{source}").sepsis_candidates
        assert spark_rows(view.select(*candidates.columns))[1] == spark_rows(candidates)[1]
        assert jobs.sofa_lab_analytics_view(spark, data_dir, "v_test_labs").count() >= jobs.score_sofa_labs(spark, data_dir).count()


def test_refresh_publishes_views_with_staged_labs(spark, data_root, tmp_path):
    data_dir = str(tmp_path / "raw")
    for name in ("patients", "admissions", "icustays", "diagnoses_icd", "d_icd_diagnoses", "labevents"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{data_dir}/{name}.parquet")
    before = jobs.sepsis_candidates(spark, data_dir).where("renal_score < 4 AND hadm_id IS NOT NULL").first()
    lab = jobs.score_sofa_labs(spark, data_dir).where(f"hadm_id = {before.hadm_id} AND itemid = 50912 AND labevent_id IS NOT NULL").first()
    # Made-up correction for the test: the creatinine value becomes critical.
    fields = {"labevent_id": lab.labevent_id, "subject_id": lab.subject_id, "hadm_id": lab.hadm_id, "specimen_id": 1, "itemid": 50912,
              "charttime": lab.charttime, "storetime": "2200-01-01 00:00:00", "value": 9.5, "valuenum": 9.5, "valueuom": "mg/dL"}
    body = "\n".join([",".join(LABEVENTS_COLUMNS), ",".join(str(fields.get(c, "")) for c in LABEVENTS_COLUMNS), ""])
    drops = [("stage/labevents/labevents_part_1.csv", dt.datetime(2200, 1, 1), body)]
    spark.createDataFrame(drops, LAB_FILE_DROPS_SCHEMA).write.parquet(f"{data_dir}/lab_file_drops.parquet")

    candidates = jobs.refresh_with_staged_labs(spark, data_dir, TableStore(spark, str(tmp_path / "store")))
    shown = spark.table("v_sofa_lab_analytics").where(f"labevent_id = {lab.labevent_id}").select("valuenum", "sofa_score").distinct().collect()
    assert [tuple(r) for r in shown] == [(9.5, 4)]
    view = spark.table("v_sepsis_analytics")
    assert view.where(f"hadm_id = {before.hadm_id}").first().renal_score == 4
    assert spark_rows(view.select(*candidates.columns))[1] == spark_rows(candidates)[1]


def test_lab_view_shuffles_whole_labs_once_per_key(spark, data_root, capsys):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        jobs.sofa_lab_analytics_view(spark, f"{data_root}/sf0.001", "v_test_labs").explain("formatted")
    finally:
        spark.conf.set(limit, before)
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\((.*), \d+\)", capsys.readouterr().out)
    keys = [re.sub(r"#\d+L?", "", key) for columns, key in shuffled if "valuenum#" in columns]
    # By lab, by admission and by stay.
    assert len(keys) == len(set(keys)) == 3, keys
