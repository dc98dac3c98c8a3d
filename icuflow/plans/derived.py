"""Every derived table of the pipeline, built lazily from one set of raw tables.

``Derived`` wires the operators together in dependency order. Each property
is a lazy DataFrame built once per instance, so a job that needs the cohort
twice plans it once; nothing runs until an action.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from icuflow.functions.keys import run_time
from icuflow.operators import clean, cohort, graph, scoring, star, summary
from icuflow.sources.bronze import RawTables


class Derived:
    """Silver, Gold and graph tables derived from the raw tables of one folder."""

    def __init__(self, raw: RawTables, as_of: dt.datetime | None = None):
        self.raw = raw
        self.as_of = as_of or run_time()

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> "Derived":
        return cls(RawTables(spark, data_dir), as_of)

    # Silver
    @cached_property
    def patients_clean(self) -> DataFrame:
        return clean.clean_patients(self.raw.patients)

    @cached_property
    def admissions_clean(self) -> DataFrame:
        return clean.clean_admissions(self.raw.admissions)

    @cached_property
    def icustays_clean(self) -> DataFrame:
        return clean.clean_icustays(self.raw.icustays)

    @cached_property
    def diagnoses_clean(self) -> DataFrame:
        return clean.clean_diagnoses(self.raw.diagnoses_icd, self.raw.d_icd_diagnoses)

    @cached_property
    def infection_diagnoses(self) -> DataFrame:
        return clean.infection_diagnoses(self.diagnoses_clean)

    @cached_property
    def labevents_sofa_clean(self) -> DataFrame:
        return clean.clean_sofa_labs(self.raw.labevents)

    @cached_property
    def icu_cohort(self) -> DataFrame:
        return clean.icu_cohort(self.icustays_clean, self.admissions_clean, self.patients_clean)

    # Scores and candidates
    @cached_property
    def scored_labs(self) -> DataFrame:
        return scoring.score_sofa_labs(self.labevents_sofa_clean)

    @cached_property
    def worst_component_scores(self) -> DataFrame:
        return summary.worst_component_scores(self.scored_labs)

    @cached_property
    def infected_admissions(self) -> DataFrame:
        return summary.infected_admissions(self.infection_diagnoses)

    @cached_property
    def sofa_stay_summary(self) -> DataFrame:
        return summary.sofa_stay_summary(self.icu_cohort, self.worst_component_scores)

    @cached_property
    def sepsis_candidates(self) -> DataFrame:
        return summary.sepsis_candidates(self.sofa_stay_summary, self.icu_cohort, self.infected_admissions)

    # Star schema
    @cached_property
    def dim_patient(self) -> DataFrame:
        return star.dim_patient(self.icu_cohort, self.as_of)

    @cached_property
    def dim_admission(self) -> DataFrame:
        return star.dim_admission(self.icu_cohort, self.as_of)

    @cached_property
    def dim_stay(self) -> DataFrame:
        return star.dim_stay(self.icu_cohort, self.as_of)

    @cached_property
    def dim_lab_component(self) -> DataFrame:
        return star.dim_lab_component(self.labevents_sofa_clean, self.as_of)

    @cached_property
    def nearest_stay(self) -> DataFrame:
        return star.nearest_stay(self.scored_labs, self.dim_stay)

    @cached_property
    def fact_sofa_lab(self) -> DataFrame:
        return star.fact_sofa_lab(
            self.scored_labs,
            self.dim_patient,
            self.dim_admission,
            self.nearest_stay,
            self.dim_lab_component,
            self.as_of,
        )

    # Cohort queries
    @cached_property
    def sample_cohort(self) -> DataFrame:
        return cohort.sample_cohort(self.icu_cohort)

    # Graph form, built directly from the DataFrames (the CSV round trip of
    # the graph build gives the same nodes and edges).
    @cached_property
    def graph_patients_and_stays(self) -> DataFrame:
        return graph.graph_patients_and_stays(graph.cohort_export(self.icu_cohort))

    @cached_property
    def graph_infections(self) -> DataFrame:
        return graph.graph_infections(graph.infection_export(self.infection_diagnoses), self.graph_patients_and_stays)

    @cached_property
    def graph_lab_events(self) -> DataFrame:
        return graph.graph_lab_events(
            graph.lab_export(self.scored_labs, self.nearest_stay), self.graph_patients_and_stays
        )

    @cached_property
    def graph(self) -> "graph.CohortGraph":
        return graph.CohortGraph(self.graph_patients_and_stays, self.graph_infections, self.graph_lab_events)
