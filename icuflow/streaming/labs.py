"""Streaming load, scoring and alerting of staged lab files.

Staged files arrive as rows of the lab-file drop table. The stream tells when
some have arrived; each batch then takes every staged file that is visible and
not loaded yet, in order of arrival. It parses them as the batch load does,
scores the accepted organ-score labs and appends them; rejected records go to
the quarantine. Scoring is per record, so no state is needed and the result
equals the batch job whatever the batch boundaries.

The alert feeds send each qualifying labevent_id once over the whole
stream: within a batch the first record in stream order (arrival time, then
path, then record position) wins, and ids already in the outbox are removed
with an anti join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icuflow.functions.alerts import alert_message
from icuflow.operators import clean, scoring
from icuflow.operators.ranking import first_per_key
from icuflow.operators.scoring import SCORED_LAB_COLUMNS
from icuflow.plans.derived import Derived
from icuflow.sources import lab_files
from icuflow.sources.bronze import LAB_FILE_DROPS_SCHEMA, read_raw
from icuflow.streaming.common import FileLoads, StreamPaths, run_to_end, table_stream

ORIGIN = ("arrived_at", "path", "record_no")

SCORED_LABS = (
    "labevent_id bigint, subject_id bigint, hadm_id bigint, itemid bigint, sofa_component string, charttime timestamp_ntz, "
    "valuenum double, valueuom string, flag string, sofa_score int"
)
ALERT_OUTBOX = (
    "labevent_id bigint, subject_id bigint, sofa_score int, component string, admission_type string, "
    "admission_location string, message string"
)
ALERT_OUTBOX_COLUMNS = [field.split()[0] for field in ALERT_OUTBOX.split(", ")]


def scored_batch(drops: DataFrame, pattern: str = lab_files.LAB_FILE_PATTERN) -> tuple[DataFrame, DataFrame]:
    """(scored labs with their origin, rejected records) of a batch of staged files."""
    parsed = lab_files.parse_lab_files(drops, pattern)
    accepted = lab_files.accepted_labs(parsed, with_origin=True)
    scored = scoring.score_sofa_labs(clean.clean_sofa_labs(accepted, carry=ORIGIN), carry=ORIGIN)
    return scored.select(*SCORED_LAB_COLUMNS, *ORIGIN), lab_files.rejected_records(parsed)


def start_file_loads(
    arrivals: DataFrame,
    visible: Callable[[], DataFrame],
    paths: StreamPaths,
    outputs: Callable[[DataFrame], dict[str, DataFrame]],
    max_files: int | None = None,
    continuous: str | None = None,
):
    """Loads staged files whenever the ``arrivals`` stream brings some; ``visible`` lists all that are there by then."""
    loads = FileLoads(arrivals.sparkSession, paths)
    writer = arrivals.writeStream.foreachBatch(lambda batch, batch_id: loads.load_new(visible(), outputs, max_files))
    return run_to_end(writer.option("checkpointLocation", paths.checkpoint), continuous)


def scored_labs_and_rejects(paths: StreamPaths) -> Callable[[DataFrame], dict[str, DataFrame]]:
    """Turns staged files into the rows of ``scored_labs`` and ``lab_file_rejects``, parsing them once."""

    def outputs(drops: DataFrame) -> dict[str, DataFrame]:
        parsed = paths.store.replace_temporary(lab_files.parse_lab_files(drops), "streams", f"_staging/{paths.root.rsplit('/', 1)[-1]}")
        accepted = lab_files.accepted_labs(parsed, with_origin=True)
        scored = scoring.score_sofa_labs(clean.clean_sofa_labs(accepted, carry=ORIGIN), carry=ORIGIN)
        return {"scored_labs": scored.select(*SCORED_LAB_COLUMNS, *ORIGIN), "lab_file_rejects": lab_files.rejected_records(parsed)}

    return outputs


def stream_scored_labs(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Runs the scored-lab stream over the staged files of ``data_dir``; returns the scored table."""
    paths = StreamPaths(spark, "stream_scored_labs", data_dir)
    arrivals = table_stream(spark, data_dir, "lab_file_drops", LAB_FILE_DROPS_SCHEMA, max_files)
    start_file_loads(arrivals, lambda: read_raw(spark, data_dir, "lab_file_drops"), paths, scored_labs_and_rejects(paths), max_files)
    return FileLoads(spark, paths).rows("scored_labs", SCORED_LABS)


def first_alerts(scored: DataFrame, min_score: int = 2) -> DataFrame:
    """Per qualifying labevent_id, its first qualifying record in stream order."""
    qualifying = scored.where(F.col("sofa_score") >= min_score)
    first = first_per_key(qualifying, ["labevent_id"], list(ORIGIN), ["subject_id", "hadm_id", "sofa_score", "sofa_component"])
    return first.select(
        "labevent_id", "subject_id", "hadm_id", "sofa_score", F.col("sofa_component").alias("component")
    )


def new_alerts(sent: Callable[[], DataFrame], dim_admission: DataFrame, infected: DataFrame | None = None) -> Callable[[DataFrame], dict[str, DataFrame]]:
    """Turns staged files into the ``outbox`` rows of labs that qualify and are not in it yet.

    ``dim_admission`` (and ``infected`` for the gated feed) are static
    tables, read from storage by each batch.
    """
    admissions = dim_admission.select("hadm_id", "admission_type", "admission_location")

    def outputs(drops: DataFrame) -> dict[str, DataFrame]:
        scored, _ = scored_batch(drops)
        if infected is not None:
            scored = scored.join(infected.select("subject_id", "hadm_id"), ["subject_id", "hadm_id"], "left_semi")
        new = first_alerts(scored).join(sent().select("labevent_id"), "labevent_id", "left_anti").join(admissions, "hadm_id", "left")
        return {"outbox": new.withColumn("message", alert_message()).select(*ALERT_OUTBOX_COLUMNS)}

    return outputs


def _alert_job(spark: SparkSession, data_dir: str, job: str, gated: bool, max_files: int | None) -> DataFrame:
    paths = StreamPaths(spark, job, data_dir)
    d = Derived.of(spark, data_dir)
    dim_adm = paths.store.replace(d.dim_admission, "streams", f"{job}_dim_admission")
    infected = paths.store.replace(d.infected_admissions, "streams", f"{job}_infected") if gated else None
    loads = FileLoads(spark, paths)
    outputs = new_alerts(lambda: loads.rows("outbox", ALERT_OUTBOX), dim_adm, infected)
    arrivals = table_stream(spark, data_dir, "lab_file_drops", LAB_FILE_DROPS_SCHEMA, max_files)
    start_file_loads(arrivals, lambda: read_raw(spark, data_dir, "lab_file_drops"), paths, outputs, max_files)
    return loads.rows("outbox", ALERT_OUTBOX)


def stream_alerts(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Runs the alert feed over the staged files of ``data_dir``; returns the whole outbox."""
    return _alert_job(spark, data_dir, "stream_alerts", gated=False, max_files=max_files)


def stream_infection_gated_alerts(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Runs the infection-gated alert feed over the staged files; returns the whole outbox."""
    return _alert_job(spark, data_dir, "stream_infection_gated_alerts", gated=True, max_files=max_files)


def stream_stage_folder(
    spark: SparkSession,
    stage_dir: str,
    store=None,
    checkpoint: str | None = None,
    max_files: int | None = None,
    continuous: str | None = None,
):
    """Scores lab files as they land in a stage folder (plain or gzip CSV files).

    Files are read whole with their path and modification time, then go
    through the same per-batch parse, scoring and quarantine as the drop
    table stream. Returns the streaming query; :class:`FileLoads` over
    ``StreamPaths(spark, 'stage_scored_labs', stage_dir)`` reads the scored
    table and the quarantine.
    """
    from icuflow.sources.stage import read_staged_files, stream_staged_files

    paths = StreamPaths(spark, "stage_scored_labs", stage_dir, store, checkpoint)
    arrivals = stream_staged_files(spark, stage_dir, max_files)
    return start_file_loads(arrivals, lambda: read_staged_files(spark, stage_dir), paths, scored_labs_and_rejects(paths), max_files, continuous)
