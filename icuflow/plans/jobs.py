"""Runnable jobs: each takes a Spark session and a raw-table folder and returns a DataFrame.

These are the entry points a scheduler or notebook calls. Read-only jobs
return a lazy DataFrame; builds write their layers under the session's store
root (see :mod:`icuflow.sources.store`) before returning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icuflow.operators import alerts, baseline, clean, cohort, graph, onset, outcomes, quality, scoring, summary, views
from icuflow.plans import builds, loads
from icuflow.plans.derived import Derived
from icuflow.sources.bronze import RAW_TABLES, RawTables
from icuflow.sources.store import TableStore
from icuflow.streaming import candidates as candidate_streams
from icuflow.streaming import labs as lab_streams


def _d(spark: SparkSession, data_dir: str) -> Derived:
    return Derived.of(spark, data_dir)


# Silver
def clean_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return _d(spark, data_dir).patients_clean


def clean_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _d(spark, data_dir).admissions_clean


def clean_icustays(spark: SparkSession, data_dir: str) -> DataFrame:
    return _d(spark, data_dir).icustays_clean


def clean_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    return _d(spark, data_dir).diagnoses_clean


def infection_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    return _d(spark, data_dir).infection_diagnoses


def clean_sofa_labs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _d(spark, data_dir).labevents_sofa_clean


def icu_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return _d(spark, data_dir).icu_cohort


def score_sofa_labs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _d(spark, data_dir).scored_labs


def worst_component_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _d(spark, data_dir).worst_component_scores


def infected_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _d(spark, data_dir).infected_admissions


def sofa_stay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _d(spark, data_dir).sofa_stay_summary


def sepsis_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _d(spark, data_dir).sepsis_candidates


# Star schema
def dim_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    return _d(spark, data_dir).dim_patient


def dim_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    return _d(spark, data_dir).dim_admission


def dim_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    return _d(spark, data_dir).dim_stay


def dim_lab_component(spark: SparkSession, data_dir: str) -> DataFrame:
    return _d(spark, data_dir).dim_lab_component


def nearest_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    return _d(spark, data_dir).nearest_stay


def fact_sofa_lab(spark: SparkSession, data_dir: str) -> DataFrame:
    return _d(spark, data_dir).fact_sofa_lab


# Alerts
def latest_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _d(spark, data_dir)
    return alerts.latest_alerts(d.scored_labs, d.dim_admission)


def infection_gated_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _d(spark, data_dir)
    return alerts.infection_gated_alerts(d.scored_labs, d.dim_admission, d.infected_admissions)


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each deterioration of an admission instead of one for each alerting lab."""
    d = _d(spark, data_dir)
    return alerts.alert_episodes(d.scored_labs, d.infected_admissions)


def alert_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renders the latest alerts and writes them to the outbox table for delivery."""
    d = _d(spark, data_dir)
    store = TableStore.for_input(spark, data_dir)
    payloads = alerts.alert_payloads(alerts.latest_alerts(d.scored_labs, d.dim_admission))
    return store.replace(payloads, builds.OUTBOX, "alert_payloads")


# Cohort queries
def sample_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return _d(spark, data_dir).sample_cohort


def cohort_scored_labs(spark: SparkSession, data_dir: str, size: int = 1000) -> DataFrame:
    d = _d(spark, data_dir)
    subjects = d.sample_cohort.where(F.col("cohort_size") == size)
    return cohort.restrict_to_cohort(d.scored_labs, subjects)


def labs_in_first_day(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _d(spark, data_dir)
    return cohort.labs_in_first_day(d.icu_cohort, d.scored_labs)


def first_day_sepsis(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _d(spark, data_dir)
    return cohort.first_day_sepsis(d.icu_cohort, d.infection_diagnoses, d.scored_labs)


def first_day_sepsis_unweighted(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _d(spark, data_dir)
    return cohort.first_day_sepsis(d.icu_cohort, d.infection_diagnoses, d.scored_labs, weighted=False)


def shared_critical_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _d(spark, data_dir)
    return cohort.shared_critical_patients(d.icu_cohort, d.infection_diagnoses, d.scored_labs)


def infected_without_labs(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _d(spark, data_dir)
    return cohort.infected_without_labs(d.icu_cohort, d.infection_diagnoses, d.scored_labs)


def lab_stats_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _d(spark, data_dir)
    return cohort.lab_stats_by_gender(d.icu_cohort, d.scored_labs)


def approx_infected_patients_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.approx_patients_by_code(_d(spark, data_dir).infection_diagnoses)


# Graph
def graph_patients_and_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    return _d(spark, data_dir).graph_patients_and_stays


def graph_infections(spark: SparkSession, data_dir: str) -> DataFrame:
    return _d(spark, data_dir).graph_infections


def graph_lab_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _d(spark, data_dir).graph_lab_events


def graph_first_day_sepsis(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.graph_first_day_sepsis(_d(spark, data_dir).graph)


def graph_shared_critical_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.graph_shared_critical_patients(_d(spark, data_dir).graph)


def graph_infected_without_labs(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.graph_infected_without_labs(_d(spark, data_dir).graph)


def graph_lab_stats_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.graph_lab_stats_by_gender(_d(spark, data_dir).graph)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _d(spark, data_dir)
    return graph.duplicate_keys(d.patients_clean, d.icustays_clean)


def reconcile_first_day_sepsis(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _d(spark, data_dir)
    table = cohort.first_day_sepsis(d.icu_cohort, d.infection_diagnoses, d.scored_labs)
    return quality.reconcile(table, graph.graph_first_day_sepsis(d.graph), ["subject_id", "stay_id", "total_24hr_sofa"])


# Quality
def bronze_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    return quality.row_count_report({name.upper(): raw.table(name) for name in RAW_TABLES})


def validation_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _d(spark, data_dir)
    return quality.validation_checks(d.patients_clean, d.admissions_clean, d.icustays_clean, d.diagnoses_clean)


def nearest_stay_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _d(spark, data_dir)
    return quality.nearest_stay_quality(d.scored_labs, d.dim_stay, d.nearest_stay)


def unmatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the raw tables that point to a patient, admission or dictionary entry that was not loaded."""
    raw = RawTables(spark, data_dir)
    return quality.unmatched_keys({name: raw.table(name) for name in RAW_TABLES})


def lab_item_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use, completeness, units and range of every lab item, to choose and check the scored ones."""
    raw = RawTables(spark, data_dir)
    return quality.lab_item_profile(raw.labevents, raw.d_labitems)


# Views and dashboards
def sepsis_analytics_view(spark: SparkSession, data_dir: str, view_name: str = views.SEPSIS_VIEW) -> DataFrame:
    """Publishes the candidate analytics view over the tables as they are now."""
    d = _d(spark, data_dir)
    views.sepsis_analytics_view(d.sepsis_candidates, d.dim_patient, d.dim_admission).createOrReplaceTempView(view_name)
    return spark.table(view_name)


def sofa_lab_analytics_view(spark: SparkSession, data_dir: str, view_name: str = views.SOFA_LAB_VIEW) -> DataFrame:
    """Publishes the lab analytics view over the tables as they are now."""
    d = _d(spark, data_dir)
    view = views.sofa_lab_analytics_view(d.fact_sofa_lab, d.dim_patient, d.dim_admission, d.dim_stay)
    view.createOrReplaceTempView(view_name)
    return spark.table(view_name)


def severity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.severity_distribution(_d(spark, data_dir).sepsis_candidates)


def mortality_by_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _d(spark, data_dir)
    return views.mortality_by_flag(d.sepsis_candidates, d.dim_admission)


def care_unit_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.care_unit_breakdown(_d(spark, data_dir).sepsis_candidates)


def stay_window_sepsis_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate flags from labs charted during each stay, beside the admission-wide ones."""
    d = _d(spark, data_dir)
    return summary.stay_window_sepsis_candidates(d.icustays_clean, d.scored_labs, d.infected_admissions, d.sepsis_candidates)


def sepsis_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each infected stay first reaches the sepsis threshold."""
    d = _d(spark, data_dir)
    return onset.sepsis_onset(d.icustays_clean, d.scored_labs, d.infected_admissions)


def hourly_organ_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organ scores of the past day at every hour of every stay, written as a table."""
    d = _d(spark, data_dir)
    store = TableStore.for_input(spark, data_dir)
    return store.replace(onset.hourly_organ_scores(d.icustays_clean, d.scored_labs), builds.GOLD, "hourly_organ_scores")


def sepsis_acute_rise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infected stays whose organ score rose by two or more over the patient's level before the admission."""
    d = _d(spark, data_dir)
    history = scoring.score_sofa_labs(clean.clean_sofa_labs(d.raw.labevents, ids=("subject_id",)))
    before = baseline.baseline_scores(d.admissions_clean, history)
    return baseline.sepsis_acute_rise(d.icustays_clean, d.worst_component_scores, before, d.infected_admissions)


def discharge_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmissions and deaths after ICU admissions that ended alive, with and without the sepsis flag."""
    d = _d(spark, data_dir)
    return outcomes.discharge_outcomes(d.icustays_clean, d.admissions_clean, d.patients_clean, d.sepsis_candidates)


# Builds
build_silver_layer = builds.build_silver_layer
build_sepsis_candidates = builds.build_sepsis_candidates
refresh_star_schema = builds.refresh_star_schema
export_graph_files = builds.export_graph_files
build_cohort_graph = builds.build_cohort_graph
graph_edges = builds.graph_edges
compare_cohort_answers = builds.compare_cohort_answers


# Staged lab files
load_lab_files = loads.load_lab_files
lab_file_rejects = loads.lab_file_rejects
lab_file_load_report = loads.lab_file_load_report
lab_file_load_history = loads.lab_file_load_history
upsert_lab_batch = loads.upsert_lab_batch
build_from_source_files = loads.build_from_source_files
refresh_with_staged_labs = loads.refresh_with_staged_labs
alert_retractions = loads.alert_retractions
sepsis_candidate_changes = loads.sepsis_candidate_changes


# Streams
stream_scored_labs = lab_streams.stream_scored_labs
stream_alerts = lab_streams.stream_alerts
stream_infection_gated_alerts = lab_streams.stream_infection_gated_alerts
stream_sepsis_candidates = candidate_streams.stream_sepsis_candidates
stream_first_day_sepsis = candidate_streams.stream_first_day_sepsis
