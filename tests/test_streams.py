"""Streams equal their batch jobs across several micro-batches, restarts and replays."""

import os
import time

import pyarrow.parquet as pq
import pytest

from icuflow.operators import clean, scoring
from icuflow.plans import jobs
from icuflow.sources import lab_files
from icuflow.sources.bronze import RAW_TABLES
from icuflow.streaming import candidates as candidate_streams
from icuflow.streaming import labs as lab_streams
from tests.compare import spark_rows


def staged_input(tmp_path, source_dir, streamed, parts, upto=None):
    """A raw folder whose ``streamed`` table is a folder of ``parts`` files, the rest linked."""
    data = tmp_path / "data"
    data.mkdir(exist_ok=True)
    for name in (*RAW_TABLES, "lab_file_drops"):
        if name != streamed and not (data / f"{name}.parquet").exists():
            os.symlink(f"{source_dir}/{name}.parquet", data / f"{name}.parquet")
    table = pq.read_table(f"{source_dir}/{streamed}.parquet")
    if streamed == "lab_file_drops":
        table = table.sort_by([("arrived_at", "ascending"), ("path", "ascending")])
    folder = data / f"{streamed}.parquet"
    folder.mkdir(exist_ok=True)
    size = -(-table.num_rows // parts)
    for i in range(parts if upto is None else upto):
        target = folder / f"part-{i:05d}.parquet"
        if not target.exists():
            pq.write_table(table.slice(i * size, size), target)
            time.sleep(0.05)
    return str(data)


def lose_checkpoint(spark, job, data):
    """Moves the stream's checkpoint away, as if it were lost."""
    from icuflow.streaming.common import StreamPaths

    checkpoint = StreamPaths(spark, job, data).checkpoint.removeprefix("file:")
    os.rename(checkpoint, f"{checkpoint}-lost")


def rows_of(df, columns):
    return spark_rows(df.select(*columns))[1]


@pytest.fixture(scope="module")
def source(data_root):
    return f"{data_root}/odd"


def test_scored_lab_stream_equals_batch(spark, tmp_path, source):
    data = staged_input(tmp_path, source, "lab_file_drops", parts=4)
    streamed = lab_streams.stream_scored_labs(spark, data, max_files=1)
    drops = spark.read.parquet(f"{source}/lab_file_drops.parquet")
    expected = scoring.score_sofa_labs(clean.clean_sofa_labs(lab_files.accepted_labs(lab_files.parse_lab_files(drops))))
    assert rows_of(streamed, expected.columns) == rows_of(expected, expected.columns)


def expected_alerts(spark, source, gated):
    from icuflow.functions.alerts import alert_message
    from icuflow.plans.derived import Derived

    d = Derived.of(spark, source)
    drops = spark.read.parquet(f"{source}/lab_file_drops.parquet")
    scored, _ = lab_streams.scored_batch(drops)
    if gated:
        scored = scored.join(d.infected_admissions, ["subject_id", "hadm_id"], "left_semi")
    first = lab_streams.first_alerts(scored).join(
        d.dim_admission.select("hadm_id", "admission_type", "admission_location"), "hadm_id", "left"
    )
    return first.withColumn("message", alert_message()).select(*lab_streams.ALERT_OUTBOX_COLUMNS)


@pytest.mark.parametrize("gated", [False, True])
def test_alert_stream_sends_each_alert_once_across_restarts(spark, tmp_path, source, gated):
    run = lab_streams.stream_infection_gated_alerts if gated else lab_streams.stream_alerts
    data = staged_input(tmp_path, source, "lab_file_drops", parts=5, upto=2)
    first = run(spark, data, max_files=1).count()
    data = staged_input(tmp_path, source, "lab_file_drops", parts=5)
    outbox = run(spark, data, max_files=1)
    expected = expected_alerts(spark, source, gated)
    columns = lab_streams.ALERT_OUTBOX_COLUMNS
    assert rows_of(outbox, columns) == rows_of(expected, columns)
    assert outbox.count() == outbox.select("labevent_id").distinct().count() >= first
    replay = run(spark, data, max_files=1)
    assert replay.count() == outbox.count()


def test_candidate_stream_equals_batch_after_restart(spark, tmp_path, source):
    data = staged_input(tmp_path, source, "labevents", parts=4, upto=2)
    candidate_streams.stream_sepsis_candidates(spark, data, max_files=1)
    data = staged_input(tmp_path, source, "labevents", parts=4)
    current = candidate_streams.stream_sepsis_candidates(spark, data, max_files=1)
    expected = jobs.sepsis_candidates(spark, source)
    assert rows_of(current, expected.columns) == rows_of(expected, expected.columns)


def test_first_day_stream_equals_batch(spark, tmp_path, source):
    data = staged_input(tmp_path, source, "labevents", parts=3)
    current = candidate_streams.stream_first_day_sepsis(spark, data, max_files=1)
    expected = jobs.first_day_sepsis(spark, source)
    assert rows_of(current, expected.columns) == rows_of(expected, expected.columns)


def test_stage_folder_stream_scores_like_the_table(spark, tmp_path, source):
    from icuflow.streaming.common import FileLoads, StreamPaths

    rows = pq.read_table(f"{source}/lab_file_drops.parquet").to_pylist()
    stage_dir = tmp_path / "stage"
    for r in sorted(rows, key=lambda r: (r["arrived_at"], r["path"])):
        target = stage_dir / r["path"]
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_text(r["body"], newline="")
        time.sleep(0.02)
    lab_streams.stream_stage_folder(spark, str(stage_dir), max_files=2)
    paths = StreamPaths(spark, "stage_scored_labs", str(stage_dir))
    streamed = FileLoads(spark, paths).rows("scored_labs", lab_streams.SCORED_LABS)
    drops = spark.read.parquet(f"{source}/lab_file_drops.parquet")
    expected = scoring.score_sofa_labs(clean.clean_sofa_labs(lab_files.accepted_labs(lab_files.parse_lab_files(drops))))
    assert rows_of(streamed, expected.columns) == rows_of(expected, expected.columns)


def test_alert_stream_resumes_in_a_new_application(spark, tmp_path, source):
    import subprocess
    import sys
    import textwrap
    from pathlib import Path

    data = staged_input(tmp_path, source, "lab_file_drops", parts=4, upto=2)
    repo = str(Path(__file__).resolve().parent.parent)
    script = textwrap.dedent(
        f"""
        import sys
        sys.path.insert(0, {repo!r})
        from pyspark.sql import SparkSession
        from icuflow.streaming import labs
        spark = (SparkSession.builder.master("local[2]")
                 .config("spark.ui.enabled", "false")
                 .config("spark.sql.shuffle.partitions", "8")
                 .config("spark.sql.warehouse.dir", {spark.conf.get("spark.sql.warehouse.dir")!r})
                 .config("spark.checkpoint.dir", {spark.conf.get("spark.checkpoint.dir")!r})
                 .getOrCreate())
        from icuflow.streaming.common import StreamPaths
        labs.stream_alerts(spark, {data!r}, max_files=1).count()
        print(StreamPaths(spark, "stream_alerts", {data!r}).checkpoint)
        spark.stop()
        """
    )
    first = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, timeout=600)
    assert first.returncode == 0, first.stderr[-2000:]
    data = staged_input(tmp_path, source, "lab_file_drops", parts=4)
    outbox = lab_streams.stream_alerts(spark, data, max_files=1)
    expected = expected_alerts(spark, source, gated=False)
    columns = lab_streams.ALERT_OUTBOX_COLUMNS
    assert rows_of(outbox, columns) == rows_of(expected, columns)
    from icuflow.streaming.common import StreamPaths

    checkpoint = StreamPaths(spark, "stream_alerts", data).checkpoint
    assert first.stdout.strip().splitlines()[-1] == checkpoint
    committed = sorted(int(p.name) for p in Path(checkpoint.removeprefix("file:"), "commits").iterdir() if p.name.isdigit())
    assert committed == [0, 1, 2, 3]


@pytest.mark.parametrize("every", [1, 2])
def test_streams_read_from_snapshots_give_the_same_tables(spark, tmp_path, source, every):
    from pathlib import Path

    from icuflow.streaming.common import StreamPaths

    data = staged_input(tmp_path, source, "labevents", parts=5)
    current = candidate_streams.stream_sepsis_candidates(spark, data, max_files=1, snapshot_every=every)
    expected = jobs.sepsis_candidates(spark, source)
    assert rows_of(current, expected.columns) == rows_of(expected, expected.columns)
    flagged = candidate_streams.stream_first_day_sepsis(spark, data, max_files=1, snapshot_every=every)
    expected_q1 = jobs.first_day_sepsis(spark, source)
    assert rows_of(flagged, expected_q1.columns) == rows_of(expected_q1, expected_q1.columns)
    changes = StreamPaths(spark, "stream_sepsis_candidates", data).change_log()
    snapshots = sorted(p.name for p in Path(changes.removeprefix("file:") + "_snapshots").iterdir() if p.name.startswith("snapshot_id="))
    assert snapshots == [f"snapshot_id={b}" for b in range(1, 5) if b % every == 0]


def test_a_new_output_location_starts_the_stream_afresh(spark, tmp_path, source):
    from icuflow.sources.store import OUTPUT_DIR_KEY

    data = staged_input(tmp_path, source, "labevents", parts=2)
    expected = jobs.first_day_sepsis(spark, source)
    try:
        for name in ("first", "second"):
            spark.conf.set(OUTPUT_DIR_KEY, str(tmp_path / name))
            flagged = candidate_streams.stream_first_day_sepsis(spark, data)
            assert rows_of(flagged, expected.columns) == rows_of(expected, expected.columns), name
    finally:
        spark.conf.unset(OUTPUT_DIR_KEY)


@pytest.mark.parametrize("job", ["stream_scored_labs", "stream_alerts"])
def test_file_streams_survive_a_lost_checkpoint_and_files_written_out_of_order(spark, tmp_path, source, job):
    data = staged_input(tmp_path, source, "lab_file_drops", parts=4)
    folder = f"{data}/lab_file_drops.parquet"
    # The last to arrive are written first, and one file only comes after the checkpoint is lost.
    for i in range(4):
        os.utime(f"{folder}/part-{i:05d}.parquet", (10**9 - i * 100, 10**9 - i * 100))
    os.rename(f"{folder}/part-00003.parquet", tmp_path / "later")
    getattr(lab_streams, job)(spark, data, max_files=7)
    lose_checkpoint(spark, job, data)
    os.rename(tmp_path / "later", f"{folder}/part-00003.parquet")
    streamed = getattr(lab_streams, job)(spark, data, max_files=2)
    if job == "stream_alerts":
        expected = expected_alerts(spark, source, gated=False)
    else:
        drops = spark.read.parquet(f"{source}/lab_file_drops.parquet")
        expected = scoring.score_sofa_labs(clean.clean_sofa_labs(lab_files.accepted_labs(lab_files.parse_lab_files(drops))))
    assert rows_of(streamed, streamed.columns) == rows_of(expected, streamed.columns)


def test_interrupted_load_leaves_nothing_behind(spark, tmp_path):
    from icuflow.streaming.common import FileLoads, StreamPaths

    files = spark.createDataFrame([(f"f{i}", 5 - i) for i in range(5)], "path string, arrived_at int")
    loads = FileLoads(spark, StreamPaths(spark, "made up", str(tmp_path)))

    def interrupted(new):
        names = new.select("path")
        return {"names": names, "late": names.withColumn("x", lab_streams.F.raise_error(lab_streams.F.lit("made up")).cast("int"))}

    with pytest.raises(Exception, match="made up"):
        loads.load_new(files, interrupted, 2)
    order = []
    loads.load_new(files, lambda new: order.append({r.path for r in new.collect()}) or {"names": new.select("path")}, 2)
    assert order == [{"f4", "f3"}, {"f2", "f1"}, {"f0"}]
    assert sorted(r.path for r in loads.rows("names", "path string").collect()) == [f"f{i}" for i in range(5)]


@pytest.mark.parametrize("job", ["stream_sepsis_candidates", "stream_first_day_sepsis"])
def test_state_streams_survive_a_lost_checkpoint(spark, tmp_path, source, job):
    data = staged_input(tmp_path, source, "labevents", parts=5, upto=4)
    getattr(candidate_streams, job)(spark, data, max_files=1)
    lose_checkpoint(spark, job, data)
    data = staged_input(tmp_path, source, "labevents", parts=5)
    current = getattr(candidate_streams, job)(spark, data, max_files=3)
    expected = getattr(jobs, job.removeprefix("stream_"))(spark, source)
    assert rows_of(current, expected.columns) == rows_of(expected, expected.columns)
