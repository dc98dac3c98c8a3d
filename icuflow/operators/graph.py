"""Property-graph form of the ICU cohort, as node and edge DataFrames.

The graph is a two-level forest::

    Patient(subject_id, gender, age)
      -ADMITTED_TO-> ICUStay(stay_id, hadm_id, intime, outtime)
           -HAS_INFECTION-> InfectionDiagnosis(icd_code, title)
           -HAS_LAB_EVENT-> LabEvent(charttime, sofa_score)

so every path pattern is a fixed number of joins. The graph is loaded from
three text exports (cohort, infections, scored labs); the builders here take
those export rows, with every field as text, and parse them the way the
loader does: times from their first 19 characters, age as a double, score
through a double to an integer. Infection and lab nodes have no key: each
export row makes a new node, so repeated rows give repeated nodes.

Labs attach to their *nearest* stay here, not to every stay of their
admission, so graph answers may legitimately differ from the table ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from icuflow.functions.times import parse_time_prefix, within_hours
from icuflow.operators.cohort import count_sharing_lower_id
from icuflow.operators.ranking import first_per_key, order_nulls_last

# Header names of the three graph export files.
COHORT_EXPORT_FIELDS = ("SUBJECT_ID", "GENDER", "ANCHOR_AGE", "STAY_ID", "HADM_ID", "INTIME", "OUTTIME")
INFECTION_EXPORT_FIELDS = ("HADM_ID", "ICD_CODE", "DIAGNOSIS_TITLE")
LAB_EXPORT_FIELDS = ("STAY_ID", "CHARTTIME", "SOFA_SCORE")


def _text(col: str) -> F.Column:
    return F.col(col).cast("string")


def cohort_export(icu_cohort: DataFrame) -> DataFrame:
    """Rows of the cohort export, one per cohort row, every field as text."""
    return icu_cohort.select(
        *[_text(src).alias(dst) for src, dst in zip(
            ["subject_id", "gender", "anchor_age", "stay_id", "hadm_id", "intime", "outtime"], COHORT_EXPORT_FIELDS
        )]
    )


def infection_export(infections: DataFrame) -> DataFrame:
    """Rows of the infection export, one per infection diagnosis row."""
    return infections.select(
        _text("hadm_id").alias("HADM_ID"), _text("icd_code").alias("ICD_CODE"), _text("diagnosis_title").alias("DIAGNOSIS_TITLE")
    )


def lab_export(fact: DataFrame, nearest: DataFrame) -> DataFrame:
    """Rows of the lab export, one per fact row, with the lab's nearest stay (empty if none)."""
    rows = fact.select("labevent_id", "charttime", "sofa_score").join(
        nearest.select("labevent_id", "stay_id"), "labevent_id", "left"
    )
    return rows.select(_text("stay_id").alias("STAY_ID"), _text("charttime").alias("CHARTTIME"), _text("sofa_score").alias("SOFA_SCORE"))


def _id(text: str) -> F.Column:
    return F.col(text).try_cast("bigint")


def _blank_to_null(col: F.Column) -> F.Column:
    return F.when(col != "", col)


def parse_cohort_rows(rows: DataFrame) -> DataFrame:
    """Typed cohort export rows: ids, gender, age as double, times cut to the second."""
    return rows.select(
        _id("SUBJECT_ID").alias("subject_id"),
        _blank_to_null(F.col("GENDER")).alias("gender"),
        F.col("ANCHOR_AGE").try_cast("double").alias("age"),
        _id("STAY_ID").alias("stay_id"),
        _id("HADM_ID").alias("hadm_id"),
        parse_time_prefix(F.col("INTIME")).alias("intime"),
        parse_time_prefix(F.col("OUTTIME")).alias("outtime"),
    )


def graph_patients_and_stays(cohort_rows: DataFrame) -> DataFrame:
    """Patient and stay nodes with one ADMITTED_TO edge per distinct (subject_id, stay_id).

    A node takes its attributes from one export row that creates it; the
    lowest row by its attributes is taken, so the choice is deterministic and
    never mixes values of different rows.
    """
    rows = parse_cohort_rows(cohort_rows).where(F.col("subject_id").isNotNull() & F.col("stay_id").isNotNull())
    patients = first_per_key(rows, ["subject_id"], ["gender", "age"], [])
    stays = first_per_key(rows, ["stay_id"], ["hadm_id", "intime", "outtime"], [])
    edges = rows.select("subject_id", "stay_id").distinct()
    joined = edges.join(patients, "subject_id").join(stays, "stay_id")
    return joined.select("subject_id", "stay_id", "gender", "age", "hadm_id", "intime", "outtime")


def _stay_nodes(patients_and_stays: DataFrame) -> DataFrame:
    return patients_and_stays.select("stay_id", "hadm_id", "intime", "outtime").distinct()


def graph_infections(infection_rows: DataFrame, patients_and_stays: DataFrame) -> DataFrame:
    """One HAS_INFECTION edge per infection export row and stay node of that admission."""
    rows = infection_rows.select(
        _id("HADM_ID").alias("hadm_id"),
        _blank_to_null(F.col("ICD_CODE")).alias("icd_code"),
        _blank_to_null(F.col("DIAGNOSIS_TITLE")).alias("diagnosis_title"),
    )
    stays = _stay_nodes(patients_and_stays).select("stay_id", "hadm_id")
    return rows.join(stays, "hadm_id", "inner").select("stay_id", "hadm_id", "icd_code", "diagnosis_title")


def graph_lab_events(lab_rows: DataFrame, patients_and_stays: DataFrame) -> DataFrame:
    """One HAS_LAB_EVENT edge per lab export row whose stay is a node."""
    rows = lab_rows.select(
        _id("STAY_ID").alias("stay_id"),
        parse_time_prefix(F.col("CHARTTIME")).alias("charttime"),
        F.col("SOFA_SCORE").try_cast("double").cast("int").alias("sofa_score"),
    ).where(F.col("stay_id").isNotNull())
    stays = _stay_nodes(patients_and_stays).select("stay_id").distinct()
    return rows.join(stays, "stay_id", "left_semi").select("stay_id", "charttime", "sofa_score")


@dataclass
class CohortGraph:
    """The cohort graph: ADMITTED_TO edges with node attributes, infection and lab edges."""

    patients_and_stays: DataFrame
    infections: DataFrame
    labs: DataFrame

    @property
    def admitted_to(self) -> DataFrame:
        return self.patients_and_stays.select("subject_id", "stay_id")

    @property
    def patients(self) -> DataFrame:
        return self.patients_and_stays.select("subject_id", "gender", "age").distinct()

    @property
    def stays(self) -> DataFrame:
        return _stay_nodes(self.patients_and_stays)

    def nodes(self) -> dict[str, DataFrame]:
        """One table per label: the nodes' properties and a text id.

        Infections and labs have no key, so each row is numbered when its table
        is computed. Store the tables before taking edges from them.
        """
        number = F.monotonically_increasing_id().cast("string").alias("id")
        return {
            "Patient": self.patients.select(_text("subject_id").alias("id"), "*"),
            "ICUStay": self.stays.select(_text("stay_id").alias("id"), "*"),
            "InfectionDiagnosis": self.infections.select(number, "*"),
            "LabEvent": self.labs.select(number, "*"),
        }

    def restricted(self, subjects: DataFrame) -> "CohortGraph":
        """The same graph with patient nodes limited to ``subjects``."""
        ids = subjects.select("subject_id")
        return CohortGraph(self.patients_and_stays.join(ids, "subject_id", "left_semi"), self.infections, self.labs)


def graph_edges(patients_and_stays: DataFrame, nodes: dict[str, DataFrame]) -> DataFrame:
    """All edges as (relation, src_label, src, dst_label, dst), with the ids of the stored node tables."""

    def edges(relation: str, src_label: str, dst_label: str, pairs: DataFrame) -> DataFrame:
        src, dst = pairs.columns
        return pairs.select(
            F.lit(relation).alias("relation"), F.lit(src_label).alias("src_label"), _text(src).alias("src"),
            F.lit(dst_label).alias("dst_label"), _text(dst).alias("dst"),
        )

    admitted = edges("ADMITTED_TO", "Patient", "ICUStay", patients_and_stays.select("subject_id", "stay_id").distinct())
    infected = edges("HAS_INFECTION", "ICUStay", "InfectionDiagnosis", nodes["InfectionDiagnosis"].select("stay_id", "id"))
    tested = edges("HAS_LAB_EVENT", "ICUStay", "LabEvent", nodes["LabEvent"].select("stay_id", "id"))
    return admitted.unionByName(infected).unionByName(tested)


def _infections_per_stay(g: CohortGraph) -> DataFrame:
    return g.infections.groupBy("stay_id").agg(F.count(F.lit(1)).alias("_infections"))


def graph_first_day_sepsis(g: CohortGraph, hours: int = 24, threshold: int = 2) -> DataFrame:
    """Q1 on the graph: (patient, stay) whose first-day lab nodes, once per infection node, sum to 2.

    The sum over (infection node, lab node) pairs of a stay equals its
    infection count times its first-day score sum, so neither set of nodes is
    paired with the other.
    """
    stays = g.stays.select("stay_id", "intime").where(F.col("intime").isNotNull())
    # Lab nodes of one draw share a time: sum them per (stay, time) first.
    per_time = g.labs.groupBy("stay_id", "charttime").agg(F.sum("sofa_score").cast("bigint").alias("_score"))
    day_labs = (
        per_time.join(stays, "stay_id", "inner")
        .where(within_hours(F.col("charttime"), F.col("intime"), hours))
        .groupBy("stay_id")
        .agg(F.sum("_score").alias("_score"))
    )
    totals = (
        g.admitted_to.join(_infections_per_stay(g), "stay_id", "inner")
        .join(day_labs, "stay_id", "inner")
        .groupBy("subject_id", "stay_id")
        .agg(F.sum(F.col("_infections") * F.col("_score")).alias("total_24hr_sofa"))
    )
    return totals.where(F.col("total_24hr_sofa") >= threshold).select(
        "subject_id", "stay_id", F.col("total_24hr_sofa").cast("bigint")
    )


def graph_shared_critical_patients(g: CohortGraph, critical_score: int = 4) -> DataFrame:
    """Q2 on the graph: the critical lab must belong to the infected stay itself."""
    critical_stays = g.labs.where(F.col("sofa_score") == critical_score).select("stay_id").distinct()
    codes = g.infections.select("stay_id", "icd_code").distinct().join(critical_stays, "stay_id", "left_semi")
    pairs = g.admitted_to.join(codes, "stay_id", "inner").select("subject_id", "icd_code").distinct()
    return count_sharing_lower_id(pairs)


def graph_infected_without_labs(g: CohortGraph) -> DataFrame:
    """Q3 on the graph: patient-stay-infection paths whose stay has no lab node."""
    paths = (
        g.admitted_to.join(_infections_per_stay(g), "stay_id", "inner")
        .join(g.labs.select("stay_id").distinct(), "stay_id", "left_anti")
    )
    return paths.agg(F.coalesce(F.sum("_infections"), F.lit(0)).cast("bigint").alias("missing_labs"))


def graph_lab_stats_by_gender(g: CohortGraph) -> DataFrame:
    """Q4 on the graph: count and mean score of lab nodes reached through stays, by gender."""
    per_stay = g.labs.groupBy("stay_id").agg(
        F.count(F.lit(1)).alias("_labs"), F.sum("sofa_score").cast("bigint").alias("_score")
    )
    rows = g.patients_and_stays.select("subject_id", "stay_id", "gender").join(per_stay, "stay_id", "inner")
    stats = rows.groupBy("gender").agg(F.sum("_labs").alias("_labs"), F.sum("_score").alias("_score"))
    out = stats.select(
        "gender",
        F.col("_labs").cast("bigint").alias("total_labs"),
        (F.col("_score") / F.col("_labs")).cast("double").alias("average_sofa"),
    )
    return order_nulls_last(out, ["gender"])


def duplicate_keys(patients_clean: DataFrame, stays_clean: DataFrame) -> DataFrame:
    """Patient and stay ids held by more than one clean row (conflicting versions)."""
    patients = patients_clean.groupBy(F.col("subject_id").alias("key_id")).agg(F.count(F.lit(1)).alias("row_count"))
    stays = stays_clean.groupBy(F.col("stay_id").alias("key_id")).agg(F.count(F.lit(1)).alias("row_count"))
    report = patients.select(F.lit("patient").alias("entity"), "key_id", "row_count").unionByName(
        stays.select(F.lit("stay").alias("entity"), "key_id", "row_count")
    )
    return report.where(F.col("row_count") > 1).select("entity", "key_id", F.col("row_count").cast("bigint"))
