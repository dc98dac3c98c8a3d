"""Loading lab files and source files into Bronze, and merging loaded labs into the cleaned ones.

The load of staged files writes accepted records, the quarantine and the
per-file audit partitioned by source file with dynamic partition overwrite: a
rerun after a failure rewrites exactly the files it reloads, and files already
recorded in the audit are skipped, so every file is parsed and lands once. Merge,
refresh and history read what the load stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from icuflow.functions.keys import run_time
from icuflow.operators import alerts, clean, incremental, scoring, summary, views
from icuflow.plans import builds
from icuflow.plans.derived import Derived
from icuflow.sources import lab_files
from icuflow.sources.bronze import LABEVENTS_COLUMNS, LABEVENTS_SCHEMA, RawTables
from icuflow.sources.ranges import RangedTable
from icuflow.sources.source_files import load_source_files
from icuflow.sources.store import TableStore, read_or_empty

BRONZE = "bronze"
SOURCE_FILE = "source_file"
MERGED_LABS = "labevents_sofa_clean_merged"
LOADED_LABS = "labevents_loaded"
#: Place of a record among the loaded files; the latest version of a lab is the greatest.
ORIGIN = T.StructType().add("arrived_at", "timestamp_ntz").add("path", "string").add("record_no", "long")
RUN_REPORTS = "run_at timestamp_ntz, path string, records bigint, accepted bigint, rejected bigint"


def _write_by_file(df: DataFrame, path: str) -> None:
    (
        df.withColumn(SOURCE_FILE, F.col("path"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(SOURCE_FILE)
        .parquet(path)
    )


def load_staged_lab_files(drops: DataFrame, store: TableStore, pattern: str = lab_files.LAB_FILE_PATTERN) -> DataFrame:
    """Loads matching files not yet loaded; returns the per-file report of this run.

    Parsed records are written once to a staging table and read back, so
    the accepted rows, the quarantine and the report all come from one parse.
    """
    report_path = store.path(BRONZE, "lab_file_load_report")
    pending = drops
    if store.exists(BRONZE, "lab_file_load_report"):
        done = store.read(BRONZE, "lab_file_load_report").where(F.col("loaded") == 1).select("path")
        pending = drops.join(done, "path", "left_anti")
    if pending.where(lab_files.matches_load_pattern(F.col("path"), pattern)).isEmpty():
        return pending.limit(0).select("path")
    parsed = store.replace(lab_files.parse_lab_files(pending, pattern), BRONZE, "_lab_file_staging")
    _write_by_file(lab_files.accepted_labs(parsed, with_origin=True), store.path(BRONZE, LOADED_LABS))
    _write_by_file(lab_files.rejected_records(parsed), store.path(BRONZE, "lab_file_rejects"))
    report = lab_files.load_report(pending, parsed, pattern)
    _write_by_file(report, report_path)
    return report


def loaded_labs(store: TableStore, files: frozenset[str] | None = None) -> DataFrame:
    """Accepted records that loads have stored, of all files or of the given folders: the 16 lab columns, then their origin."""
    schema = T.StructType([*LABEVENTS_SCHEMA.fields, *ORIGIN])
    folder = store.path(BRONZE, LOADED_LABS)
    if files is None:
        return read_or_empty(store.spark, folder, schema)
    paths = [f"{folder}/{file}" for file in sorted(files)]
    return store.spark.read.schema(schema).parquet(*paths) if paths else store.spark.createDataFrame([], schema)


def merged_labs(store: TableStore) -> RangedTable:
    """The cleaned organ-score labs with all merged loads; ``loaded_from`` tells which record a row comes from."""
    added = T.StructType().add("sofa_component", "string").add("loaded_from", ORIGIN)
    return RangedTable(store, "silver", MERGED_LABS, "labevent_id", T.StructType([*LABEVENTS_SCHEMA.fields, *added]))


def load_lab_files(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Loads the staged lab files of ``data_dir`` and returns every loaded record (16 columns)."""
    store = store or TableStore.for_input(spark, data_dir)
    load_staged_lab_files(RawTables(spark, data_dir).lab_file_drops, store)
    return loaded_labs(store).select(*LABEVENTS_COLUMNS)


def lab_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined records of the staged lab files: (path, record_no, raw)."""
    drops = RawTables(spark, data_dir).lab_file_drops
    return lab_files.rejected_records(lab_files.parse_lab_files(drops))


def lab_file_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staged file: loaded flag and record, accepted and rejected counts."""
    drops = RawTables(spark, data_dir).lab_file_drops
    return lab_files.load_report(drops, lab_files.parse_lab_files(drops))


def lab_file_load_history(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """One row per quarter-hourly load run that found new files, from the stored reports of the runs.

    Each file's report is stored once, under the run that loads it.
    """
    store = store or TableStore.for_input(spark, data_dir)
    drops = RawTables(spark, data_dir).lab_file_drops
    load_staged_lab_files(drops, store)
    stored = store.path(BRONZE, "lab_file_run_reports")
    if store.exists(BRONZE, "lab_file_load_report"):
        reports = lab_files.reports_by_run(drops, store.read(BRONZE, "lab_file_load_report"))
        new = reports.join(read_or_empty(spark, stored, RUN_REPORTS).select("path"), "path", "left_anti")
        new.select("run_at", "path", "records", "accepted", "rejected").write.mode("append").parquet(stored)
    return lab_files.load_history(read_or_empty(spark, stored, RUN_REPORTS))


def upsert_lab_batch(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """The cleaned organ-score labs after merging the staged lab files into them; writes a new version if there are new files."""
    return merge_staged_labs(spark, data_dir, store or TableStore.for_input(spark, data_dir)).drop("loaded_from")


def merge_staged_labs(spark: SparkSession, data_dir: str, store: TableStore) -> DataFrame:
    """Loads the staged lab files and merges their records; returns the merged labs as :func:`merged_labs` stores them.

    The merged labs are stored in ranges of labevent_id. A merge reads only files
    that no earlier one took, and rewrites only the ranges that their records fall
    into; without new files nothing is written. If the raw labs themselves have
    changed, the table is built anew from them and every loaded file.
    """
    raw = RawTables(spark, data_dir)
    load_staged_lab_files(raw.lab_file_drops, store)
    table = merged_labs(store)
    source = _files_of(raw.labevents)
    current = table.ledger()
    rebuilt = current is None or current.source != source
    if rebuilt:
        current = table.new_ledger(source, raw.labevents)
    files = frozenset(name for name in store.folders(store.path(BRONZE, LOADED_LABS)) if name.startswith(SOURCE_FILE))
    new_files = files - current.merged
    if rebuilt or new_files:
        loaded = loaded_labs(store, new_files).withColumn("loaded_from", F.struct(*ORIGIN.names))
        batch = clean.clean_sofa_labs(loaded, carry=("loaded_from",))
        if rebuilt:
            untouched = raw.labevents.withColumn("loaded_from", F.lit(None).cast(loaded.schema["loaded_from"].dataType))
            ranges, stored = [], clean.clean_sofa_labs(untouched, carry=("loaded_from",))
        else:
            ranges = table.touched(current, batch)
            stored = table.read(current, ranges)
        current = table.write(incremental.merge_loaded_labs(stored, batch), current, ranges, new_files)
    return table.read(current)


def _files_of(table: DataFrame) -> str:
    """Number of a stored table's files and a checksum of their names, sizes and times; reads none of its columns."""
    files = table.select(*[F.col(f"_metadata.file_{part}").alias(part) for part in ("path", "size", "modification_time")]).distinct()
    return "-".join(map(str, files.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()))


def refresh_with_staged_labs(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Loads the staged lab files, merges them and rebuilds every later table; returns the sepsis candidates.

    Rejected records are quarantined by the load. The star schema, the alert
    outbox, the stay summary and the candidates all follow the merged labs, and
    both analytics views are published over the tables stored here.
    """
    store = store or TableStore.for_input(spark, data_dir)
    d = Derived.of(spark, data_dir)
    d.labevents_sofa_clean = upsert_lab_batch(spark, data_dir, store)
    fact = builds.write_star_schema(RawTables(spark, data_dir), d.labevents_sofa_clean, store, run_time())
    d.scored_labs = store.replace(d.scored_labs, builds.GOLD, "sofa_lab_fact")
    d.sofa_stay_summary = store.replace(d.sofa_stay_summary, builds.GOLD, "sofa_stay_summary")
    candidates = store.replace(d.sepsis_candidates, builds.GOLD, "sepsis_candidates")
    patients, admissions, stays = (store.read(builds.GOLD, name) for name in ("dim_patient", "dim_admission", "dim_stay"))
    views.sepsis_analytics_view(candidates, patients, admissions).createOrReplaceTempView(views.SEPSIS_VIEW)
    views.sofa_lab_analytics_view(fact, patients, admissions, stays).createOrReplaceTempView(views.SOFA_LAB_VIEW)
    return candidates


def build_from_source_files(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Loads the eight raw tables from compressed CSV files and builds the sepsis candidates from what was loaded.

    ``source_dir`` holds the files as :data:`icuflow.sources.source_files.SOURCE_FILES`
    names them. A rerun replaces every table.
    """
    store = store or TableStore.for_input(spark, source_dir)
    return builds.write_sepsis_candidates(load_source_files(spark, source_dir, store), store)


def alert_retractions(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Alerts that a staged correction no longer supports; each lab's retraction goes to the outbox once."""
    store = store or TableStore.for_input(spark, data_dir)
    merged = merge_staged_labs(spark, data_dir, store)
    corrections = scoring.score_sofa_labs(merged.where("loaded_from IS NOT NULL"))
    retractions = alerts.alert_retractions(Derived.of(spark, data_dir).scored_labs, corrections)
    sent = read_or_empty(spark, store.path(builds.OUTBOX, "alert_retractions"), retractions.schema)
    store.append(retractions.join(sent.select("labevent_id"), "labevent_id", "left_anti"), builds.OUTBOX, "alert_retractions")
    return retractions


def sepsis_candidate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays whose total organ score changes once the staged labs are merged."""
    before, after = Derived.of(spark, data_dir), Derived.of(spark, data_dir)
    after.labevents_sofa_clean = upsert_lab_batch(spark, data_dir)
    return summary.candidate_changes(before.sepsis_candidates, after.sepsis_candidates)
