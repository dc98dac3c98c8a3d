"""Whole builds that write the Silver, Gold and graph layers.

Each build reads raw tables, writes every table it owns as its new current
version, never appending, and reads each written table back, so a
later step starts from stored data instead of re-running the lineage that
produced it. A rerun on unchanged input writes the same rows.
"""

from __future__ import annotations

import datetime as dt
import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icuflow.functions.keys import run_time
from icuflow.operators import alerts, clean, cohort, graph, quality, scoring, star, summary
from icuflow.plans.derived import Derived
from icuflow.sources.bronze import RawTables
from icuflow.sources.export import export_csv, read_named_csv
from icuflow.sources.store import TableStore

log = logging.getLogger(__name__)

SILVER = "silver"
GOLD = "gold"
GRAPH = "graph"
OUTBOX = "outbox"
BENCHMARK = "benchmark"

# Silver tables in build order: diagnoses before infection diagnoses, the
# three entity tables before the cohort.
SILVER_TABLES = (
    "patients_clean",
    "admissions_clean",
    "icustays_clean",
    "diagnoses_clean",
    "infection_diagnosis_clean",
    "labevents_sofa_clean",
    "icu_cohort_clean",
)


def write_silver(raw: RawTables, store: TableStore) -> dict[str, DataFrame]:
    """Builds and writes the seven Silver tables; returns scans of the written tables."""
    out: dict[str, DataFrame] = {}
    out["patients_clean"] = store.replace(clean.clean_patients(raw.patients), SILVER, "patients_clean")
    out["admissions_clean"] = store.replace(clean.clean_admissions(raw.admissions), SILVER, "admissions_clean")
    out["icustays_clean"] = store.replace(clean.clean_icustays(raw.icustays), SILVER, "icustays_clean")
    out["diagnoses_clean"] = store.replace(
        clean.clean_diagnoses(raw.diagnoses_icd, raw.d_icd_diagnoses), SILVER, "diagnoses_clean"
    )
    out["infection_diagnosis_clean"] = store.replace(
        clean.infection_diagnoses(out["diagnoses_clean"]), SILVER, "infection_diagnosis_clean"
    )
    out["labevents_sofa_clean"] = store.replace(clean.clean_sofa_labs(raw.labevents), SILVER, "labevents_sofa_clean")
    out["icu_cohort_clean"] = store.replace(
        clean.icu_cohort(out["icustays_clean"], out["admissions_clean"], out["patients_clean"]),
        SILVER,
        "icu_cohort_clean",
    )
    return out


def build_silver_layer(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Writes the Silver layer and reports (table_name, row_count) of each written table."""
    store = store or TableStore.for_input(spark, data_dir)
    tables = write_silver(RawTables(spark, data_dir), store)
    return quality.row_count_report({name: tables[name] for name in SILVER_TABLES}, name_column="table_name")


def build_sepsis_candidates(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Raw tables to the sepsis candidate table: Silver, scored labs, stay summary, candidates.

    Writes the seven Silver tables, the scored labs, sofa_stay_summary and
    sepsis_candidates, and returns the stored candidate table.
    """
    return write_sepsis_candidates(RawTables(spark, data_dir), store or TableStore.for_input(spark, data_dir))


def write_sepsis_candidates(raw: RawTables, store: TableStore) -> DataFrame:
    """Writes every table from the given raw ones to the sepsis candidates; returns the stored candidates."""
    silver = write_silver(raw, store)
    scored = store.replace(scoring.score_sofa_labs(silver["labevents_sofa_clean"]), GOLD, "sofa_lab_fact")
    worst = summary.worst_component_scores(scored)
    stay_summary = store.replace(
        summary.sofa_stay_summary(silver["icu_cohort_clean"], worst), GOLD, "sofa_stay_summary"
    )
    infected = summary.infected_admissions(silver["infection_diagnosis_clean"])
    candidates = summary.sepsis_candidates(stay_summary, silver["icu_cohort_clean"], infected)
    return store.replace(candidates, GOLD, "sepsis_candidates")


def refresh_star_schema(
    spark: SparkSession,
    data_dir: str,
    store: TableStore | None = None,
    as_of: dt.datetime | None = None,
) -> DataFrame:
    """The scheduled refresh: clean labs, four dimensions, the fact, then the alert outbox.

    One as-of time is taken per run and stamped on every audit column. The
    ICU cohort is rebuilt from the raw tables and stored once, then feeds
    the three cohort dimensions. Dimensions are written before the fact,
    which looks its keys up in the stored dimensions.
    """
    store = store or TableStore.for_input(spark, data_dir)
    raw = RawTables(spark, data_dir)
    labs = store.replace(clean.clean_sofa_labs(raw.labevents), SILVER, "labevents_sofa_clean")
    return write_star_schema(raw, labs, store, as_of or run_time())


def write_star_schema(raw: RawTables, labs: DataFrame, store: TableStore, as_of: dt.datetime) -> DataFrame:
    """Writes the dimensions, the fact and the alert outbox for stored clean labs; returns the stored fact."""
    # The cohort feeds three dimensions; it is written once and read back.
    cohort_rows = store.replace(
        clean.icu_cohort(
            clean.clean_icustays(raw.icustays), clean.clean_admissions(raw.admissions), clean.clean_patients(raw.patients)
        ),
        SILVER,
        "icu_cohort_clean",
    )
    d_patient = store.replace(star.dim_patient(cohort_rows, as_of), GOLD, "dim_patient")
    d_admission = store.replace(star.dim_admission(cohort_rows, as_of), GOLD, "dim_admission")
    d_stay = store.replace(star.dim_stay(cohort_rows, as_of), GOLD, "dim_stay")
    d_component = store.replace(star.dim_lab_component(labs, as_of), GOLD, "dim_lab_component")
    scored = scoring.score_sofa_labs(labs)
    nearest = store.replace(star.nearest_stay(scored, d_stay), GOLD, "nearest_stay")
    fact = store.replace(
        star.fact_sofa_lab(scored, d_patient, d_admission, nearest, d_component, as_of), GOLD, "fact_sofa_lab"
    )
    selected = alerts.latest_alerts(fact, d_admission)
    store.replace(alerts.alert_payloads(selected), OUTBOX, "alert_payloads")
    return fact


GRAPH_FILES = ("icu_cohort.csv", "infections.csv", "sofa_labs.csv")


def export_graph_files(
    spark: SparkSession, data_dir: str, store: TableStore | None = None, derived: Derived | None = None
) -> DataFrame:
    """Writes the three graph export files and reports (file_name, line_count) of each.

    The cohort, infection diagnoses, scored labs and their nearest stays are
    stored once and the exports are written from the stored tables. The lab
    export has one line per scored lab, which is one line per fact row (the
    fact keeps every scored lab with its time and score).
    """
    store = store or TableStore.for_input(spark, data_dir)
    d = derived or Derived.of(spark, data_dir)
    cohort_rows = store.replace(d.icu_cohort, GRAPH, "source_cohort")
    infections = store.replace(d.infection_diagnoses, GRAPH, "source_infections")
    scored = store.replace(scoring.score_sofa_labs(d.labevents_sofa_clean), GRAPH, "source_labs")
    nearest = store.replace(star.nearest_stay(scored, star.dim_stay(cohort_rows, d.as_of)), GRAPH, "source_nearest_stay")
    exports = {
        "icu_cohort.csv": graph.cohort_export(cohort_rows),
        "infections.csv": graph.infection_export(infections),
        "sofa_labs.csv": graph.lab_export(scored, nearest),
    }
    counts = {}
    for name, rows in exports.items():
        counts[name] = export_csv(rows, store.next_path(GRAPH, f"export/{name}"))
    return quality.row_count_report(counts, name_column="file_name").withColumnRenamed("row_count", "line_count")


def write_graph(g: graph.CohortGraph, store: TableStore) -> tuple[dict[str, DataFrame], DataFrame]:
    """Stores one node table per label and one table of all edges, and returns both."""
    nodes = {label: store.replace(table, GRAPH, f"node_{label.lower()}") for label, table in g.nodes().items()}
    return nodes, store.replace(graph.graph_edges(g.patients_and_stays, nodes), GRAPH, "edges")


def graph_edges(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Writes the cohort graph's node tables and its single edge table, and returns the edges."""
    store = store or TableStore.for_input(spark, data_dir)
    d = Derived.of(spark, data_dir)
    d.graph_patients_and_stays = store.replace(d.graph_patients_and_stays, GRAPH, "patients_and_stays")
    return write_graph(d.graph, store)[1]


def build_cohort_graph(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Exports the graph files, reads them back as text and writes the node and edge tables.

    Returns one row per node label and edge type with its element count, and
    writes the duplicate patient and stay ids (which break the graph's node
    keys) as a report beside the graph.
    """
    store = store or TableStore.for_input(spark, data_dir)
    d = Derived.of(spark, data_dir)
    export_graph_files(spark, data_dir, store, d)
    files = {name: read_named_csv(spark, store.current_path(GRAPH, f"export/{name}")) for name in GRAPH_FILES}
    pas = store.replace(graph.graph_patients_and_stays(files["icu_cohort.csv"]), GRAPH, "patients_and_stays")
    infections = graph.graph_infections(files["infections.csv"], pas)
    labs = graph.graph_lab_events(files["sofa_labs.csv"], pas)
    nodes, _ = write_graph(graph.CohortGraph(pas, infections, labs), store)
    infections, labs = nodes["InfectionDiagnosis"], nodes["LabEvent"]
    store.replace(graph.duplicate_keys(d.patients_clean, d.icustays_clean), GRAPH, "duplicate_keys")
    counts = [
        ("Patient", "node", pas.select("subject_id").distinct()),
        ("ICUStay", "node", pas.select("stay_id").distinct()),
        ("InfectionDiagnosis", "node", infections),
        ("LabEvent", "node", labs),
        ("ADMITTED_TO", "edge", pas.select("subject_id", "stay_id").distinct()),
        ("HAS_INFECTION", "edge", infections),
        ("HAS_LAB_EVENT", "edge", labs),
    ]
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("element_count")).select(
            F.lit(element).alias("element"), F.lit(kind).alias("kind"), "element_count"
        )
        for element, kind, df in counts
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _single_value(df: DataFrame, column: str) -> int:
    row = df.select(column).first()
    return int(row[0]) if row is not None and row[0] is not None else 0


def compare_cohort_answers(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Runs Q1-Q4 on the table form and the graph form for each nested cohort and compares.

    The graph form is built and stored once before timing. Each (query,
    cohort size, side) runs as its own Spark job; its elapsed time is
    recorded in a timing table beside the results, and a warning is logged
    when the two sides of a query disagree (they legitimately may: labs
    attach by admission in tables and by nearest stay in the graph).
    """
    store = store or TableStore.for_input(spark, data_dir)
    d = Derived.of(spark, data_dir)
    # Later tables are derived from the ones stored here.
    d.scored_labs = scored = store.replace(d.scored_labs, BENCHMARK, "scored_labs")
    d.icu_cohort = cohort_rows = store.replace(d.icu_cohort, BENCHMARK, "icu_cohort")
    d.infection_diagnoses = infections = store.replace(d.infection_diagnoses, BENCHMARK, "infection_diagnoses")
    d.graph_patients_and_stays = store.replace(d.graph_patients_and_stays, BENCHMARK, "patients_and_stays")
    cohorts = store.replace(d.sample_cohort, BENCHMARK, "sample_cohort")
    g = graph.CohortGraph(
        d.graph_patients_and_stays,
        store.replace(d.graph_infections, BENCHMARK, "has_infection"),
        store.replace(d.graph_lab_events, BENCHMARK, "has_lab_event"),
    )
    results = []
    for size in cohort.COHORT_SIZES:
        subjects = cohorts.where(F.col("cohort_size") == size).select("subject_id")
        rows = cohort.restrict_to_cohort(cohort_rows, subjects)
        sub_graph = g.restricted(subjects)
        table_side = {
            "q1": lambda: cohort.first_day_sepsis(rows, infections, scored).count(),
            "q2": lambda: _single_value(cohort.shared_critical_patients(rows, infections, scored), "matched_patients"),
            "q3": lambda: _single_value(cohort.infected_without_labs(rows, infections, scored), "missing_labs"),
            "q4": lambda: _single_value(cohort.lab_stats_by_gender(rows, scored).agg(F.sum("total_labs").alias("n")), "n"),
        }
        graph_side = {
            "q1": lambda: graph.graph_first_day_sepsis(sub_graph).count(),
            "q2": lambda: _single_value(graph.graph_shared_critical_patients(sub_graph), "matched_patients"),
            "q3": lambda: _single_value(graph.graph_infected_without_labs(sub_graph), "missing_labs"),
            "q4": lambda: _single_value(graph.graph_lab_stats_by_gender(sub_graph).agg(F.sum("total_labs").alias("n")), "n"),
        }
        for query in ("q1", "q2", "q3", "q4"):
            answers = {}
            for side, runs in (("table", table_side), ("graph", graph_side)):
                start = time.perf_counter()
                answers[side] = runs[query]()
                results.append((query, size, side, answers[side], time.perf_counter() - start))
            if answers["table"] != answers["graph"]:
                log.warning("%s at cohort %d: table gives %d, graph gives %d", query, size, answers["table"], answers["graph"])
    timings = spark.createDataFrame(
        results, "query string, cohort_size int, side string, result bigint, elapsed_seconds double"
    )
    timings = store.replace(timings, GOLD, "cohort_benchmark")
    other = timings.select(
        "query", "cohort_size", F.col("side").alias("_other_side"), F.col("result").alias("_other_result")
    )
    paired = timings.join(other, ["query", "cohort_size"]).where(F.col("side") != F.col("_other_side"))
    return paired.select(
        "query",
        "cohort_size",
        "side",
        "result",
        F.when(F.col("result") == F.col("_other_result"), 1).otherwise(0).cast("int").alias("agree"),
    )

