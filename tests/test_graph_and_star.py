"""The graph built through its CSV exports equals the one built directly; star-schema rules."""

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from icuflow.operators import clean, star
from icuflow.plans import builds
from icuflow.plans.derived import Derived
from icuflow.sources.store import TableStore
from tests.compare import spark_rows

AS_OF = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
def test_graph_from_exported_files_equals_direct_graph(spark, tmp_path, data_root, dataset):
    data_dir = f"{data_root}/{dataset}"
    store = TableStore(spark, str(tmp_path / "layers"))
    builds.build_cohort_graph(spark, data_dir, store).collect()
    d = Derived.of(spark, data_dir)
    for stored, direct in (
        ("patients_and_stays", d.graph_patients_and_stays),
        ("node_infectiondiagnosis", d.graph_infections),
        ("node_labevent", d.graph_lab_events),
    ):
        from_files = store.read(builds.GRAPH, stored).select(*direct.columns)
        assert spark_rows(from_files)[1] == spark_rows(direct)[1], stored


def test_edges_join_the_stored_nodes(spark, tmp_path, data_root):
    data_dir, store = f"{data_root}/odd", TableStore(spark, str(tmp_path / "layers"))
    edges = builds.graph_edges(spark, data_dir, store)
    d = Derived.of(spark, data_dir)
    expected = {
        "ADMITTED_TO": d.graph_patients_and_stays.count(),
        "HAS_INFECTION": d.graph_infections.count(),
        "HAS_LAB_EVENT": d.graph_lab_events.count(),
    }
    counts = edges.groupBy("relation").agg(F.count("*"), F.countDistinct("src", "dst")).collect()
    assert {r[0]: r[1] for r in counts} == {r[0]: r[2] for r in counts} == {k: n for k, n in expected.items() if n}
    for end in ("src", "dst"):
        for (label,) in edges.select(f"{end}_label").distinct().collect():
            nodes = store.read(builds.GRAPH, f"node_{label.lower()}").select(F.col("id").alias(end))
            assert nodes.count() == nodes.distinct().count()
            assert edges.where(F.col(f"{end}_label") == label).join(nodes, end, "left_anti").isEmpty()


def cohort_rows(spark, rows):
    return spark.createDataFrame(
        rows, "subject_id bigint, hadm_id bigint, stay_id bigint, gender string, anchor_age bigint, race string"
    ).select(
        "subject_id", "hadm_id", "stay_id", "gender", "anchor_age",
        F.lit(2100).cast("bigint").alias("anchor_year"), F.lit("2014 - 2016").alias("anchor_year_group"), "race",
    )


def test_dimension_maxima_are_taken_column_by_column(spark):
    c = cohort_rows(spark, [(1, 10, 100, "F", 80, "b"), (1, 10, 100, "M", 20, None), (1, 11, 101, None, None, "a")])
    row = star.dim_patient(c, AS_OF).first()
    assert (row.gender, row.anchor_age, row.race) == ("M", 80, "b")
    assert row.patient_sk == hashlib.sha256(b"1").hexdigest()
    assert row.created_at == row.updated_at


def test_fact_keys_are_looked_up_not_computed(spark):
    t = dt.datetime(2100, 1, 1)
    scored = spark.createDataFrame(
        [(1, 1, 10, 50912, "renal_creatinine", t, 1.0, "mg/dL", None, 0), (2, 9, 90, 50912, "renal_creatinine", t, 1.0, "mg/dL", None, 0)],
        "labevent_id bigint, subject_id bigint, hadm_id bigint, itemid bigint, sofa_component string, charttime timestamp_ntz, "
        "valuenum double, valueuom string, flag string, sofa_score int",
    )
    c = cohort_rows(spark, [(1, 10, 100, "F", 80, "b")]).withColumn("intime", F.lit(t)).withColumn(
        "outtime", F.lit(t)).withColumn("first_careunit", F.lit("U")).withColumn("last_careunit", F.lit("U")).withColumn(
        "los", F.lit(1.0))
    stays = star.dim_stay(c, AS_OF)
    fact = star.fact_sofa_lab(
        scored,
        star.dim_patient(c, AS_OF),
        star.dim_admission(c.withColumn("admittime", F.lit(t)).withColumn("dischtime", F.lit(t)).withColumn(
            "deathtime", F.lit(None).cast("timestamp_ntz")).withColumn("admission_type", F.lit("X")).withColumn(
            "admission_location", F.lit("Y")).withColumn("discharge_location", F.lit("Z")).withColumn(
            "insurance", F.lit("I")).withColumn("language", F.lit("L")).withColumn("marital_status", F.lit("M")), AS_OF),
        star.nearest_stay(scored, stays),
        star.dim_lab_component(scored.withColumn("itemid", F.col("itemid")), AS_OF),
        AS_OF,
    )
    rows = {r.labevent_id: r for r in fact.collect()}
    assert rows[1].patient_sk and rows[1].admission_sk and rows[1].stay_sk
    assert (rows[2].patient_sk, rows[2].admission_sk, rows[2].stay_sk) == (None, None, None)
    assert rows[2].lab_component_sk == rows[1].lab_component_sk


def test_infection_keywords_match_substrings_only_ignoring_case(spark):
    # Made-up diagnosis titles for the test.
    titles = [
        ("Sepsis, unspecified", True),
        ("ANTIBACTERIAL prophylaxis", True),
        ("Septic shock", False),
        ("Infectious colitis", False),
        ("İnfection of bone", False),
        ("bactériémie", False),
        ("Urosepsis", True),
        (None, False),
    ]
    dx = spark.createDataFrame(
        [(1, i, 1, "X", 10, t) for i, (t, _) in enumerate(titles)],
        "subject_id bigint, hadm_id bigint, seq_num bigint, icd_code string, icd_version bigint, diagnosis_title string",
    )
    kept = {r.hadm_id for r in clean.infection_diagnoses(dx).collect()}
    assert kept == {i for i, (_, hit) in enumerate(titles) if hit}


def test_fact_keeps_the_patient_key_of_a_lab_without_admission(spark):
    t = dt.datetime(2100, 1, 1)
    scored = spark.createDataFrame(
        [(1, 1, None, 50912, "renal_creatinine", t, 1.0, "mg/dL", None, 0)],
        "labevent_id bigint, subject_id bigint, hadm_id bigint, itemid bigint, sofa_component string, charttime timestamp_ntz, "
        "valuenum double, valueuom string, flag string, sofa_score int",
    )
    patients = spark.createDataFrame([("pk", 1)], "patient_sk string, subject_id bigint")
    admissions = spark.createDataFrame([], "admission_sk string, hadm_id bigint")
    nearest = spark.createDataFrame([], "labevent_id bigint, stay_sk string")
    components = spark.createDataFrame([], "lab_component_sk string, itemid bigint, sofa_component string")
    row = star.fact_sofa_lab(scored, patients, admissions, nearest, components, AS_OF).first()
    assert (row.patient_sk, row.admission_sk, row.stay_sk) == ("pk", None, None)
