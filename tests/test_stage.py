"""Files on a stage folder parse like the drop table; typed CSV scans split bad rows."""

import datetime as dt

import pyarrow.parquet as pq

from icuflow.sources import lab_files, stage
from icuflow.sources.bronze import LABEVENTS_SCHEMA
from tests.compare import spark_rows


def write_stage(tmp_path, data_root):
    rows = pq.read_table(f"{data_root}/odd/lab_file_drops.parquet").to_pylist()
    root = tmp_path / "stage"
    for r in rows:
        target = root / r["path"]
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_text(r["body"], newline="")
    return root, rows


def test_staged_files_parse_like_the_drop_table(spark, tmp_path, data_root):
    root, _ = write_stage(tmp_path, data_root)
    from_files = lab_files.parse_lab_files(stage.read_staged_files(spark, str(root)))
    from_table = lab_files.parse_lab_files(spark.read.parquet(f"{data_root}/odd/lab_file_drops.parquet"))
    prefix = f"file:{root}/"
    files_rows = from_files.selectExpr(f"substring(path, {len(prefix) + 1}) as path", "record_no", "raw", "accepted")
    table_rows = from_table.select("path", "record_no", "raw", "accepted")
    assert spark_rows(files_rows)[1] == spark_rows(table_rows)[1]


def test_typed_csv_scan_splits_malformed_rows(spark, tmp_path):
    # Made-up lab file for the test: one good row, one with a bad time, one with a bad id.
    header = ",".join(f.name for f in LABEVENTS_SCHEMA.fields)
    body = "\n".join(
        [
            header,
            '1,2,3,4,50912,2100-01-01 10:00:00,,"1,5",1.5,mg/dL,,,,ROUTINE,"a ""b""",P1',
            "2,2,3,4,50912,not a time,,1,1,mg/dL,,,,,,",
            "3x,2,3,4,50912,2100-01-01 10:00:00,,1,1,mg/dL,,,,,,",
        ]
    ) + "\n"
    path = tmp_path / "labs.csv"
    path.write_text(body)
    good, bad = stage.split_malformed(stage.read_typed_csv(spark, str(path), LABEVENTS_SCHEMA))
    rows = good.collect()
    assert [(r.labevent_id, r.value, r.comments, r.charttime) for r in rows] == [(1, "1,5", 'a "b"', dt.datetime(2100, 1, 1, 10))]
    assert sorted(r.raw.split(",")[0] for r in bad.collect()) == ["2", "3x"]
