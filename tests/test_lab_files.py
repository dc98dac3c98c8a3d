"""The staged-file loader against an independent Python parse, plus a hand-made odd file."""

import csv
import datetime as dt
import io
import math
import re

import pyarrow.parquet as pq
import pytest

from icuflow.sources import lab_files
from icuflow.sources.bronze import LAB_FILE_DROPS_SCHEMA, LABEVENTS_COLUMNS, LABEVENTS_WIDTHS

IDS = {"labevent_id", "subject_id", "hadm_id", "specimen_id", "itemid"}
DOUBLES = {"valuenum", "ref_range_lower", "ref_range_upper"}
TIMES = {"charttime", "storetime"}


def split_raw_records(body: str) -> list[str]:
    """Records of a body by quote parity: a line end outside quotes ends a record."""
    records, current, quoted = [], [], False
    for ch in body:
        if ch == '"':
            quoted = not quoted
        if ch == "\n" and not quoted:
            records.append("".join(current))
            current = []
        else:
            current.append(ch)
    if current:
        records.append("".join(current))
    return records


def convert(name, text):
    if text == "":
        return True, None
    if name in IDS:
        if not re.fullmatch(r"[+-]?[0-9]+", text) or not -(2**63) <= int(text) < 2**63:
            return False, None
        return True, int(text)
    if name in DOUBLES:
        try:
            return True, float(text.strip())
        except ValueError:
            return False, None
    if name in TIMES:
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text):
            return False, None
        try:
            return True, dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return False, None
    return len(text) <= LABEVENTS_WIDTHS.get(name, 10**9), text


def brute_force(drops):
    accepted, rejected = [], []
    for path, _, body in drops:
        if not re.fullmatch(r".*labevents_part_.*", path):
            continue
        raws = split_raw_records(body)[1:]
        for no, raw in enumerate(raws, start=1):
            fields = next(csv.reader(io.StringIO(raw, newline="")), [""])
            ok = len(fields) == len(LABEVENTS_COLUMNS)
            values = []
            if ok:
                for name, text in zip(LABEVENTS_COLUMNS, fields):
                    good, value = convert(name, text)
                    ok = ok and good
                    values.append(value)
            (accepted if ok else rejected).append((path, no, raw, tuple(values)))
    return accepted, rejected


def key(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return repr(v)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd", "sf0.01"])
def test_loader_matches_python_parse(spark, data_root, dataset):
    table = pq.read_table(f"{data_root}/{dataset}/lab_file_drops.parquet").to_pylist()
    drops_rows = [(r["path"], r["arrived_at"], r["body"]) for r in table]
    expected_ok, expected_bad = brute_force(drops_rows)
    drops = spark.read.parquet(f"{data_root}/{dataset}/lab_file_drops.parquet")
    parsed = lab_files.parse_lab_files(drops)
    got_ok = sorted(tuple(key(v) for v in r) for r in lab_files.accepted_labs(parsed).collect())
    assert got_ok == sorted(tuple(key(v) for v in vals) for _, _, _, vals in expected_ok)
    got_bad = sorted((r.path, r.record_no, r.raw) for r in lab_files.rejected_records(parsed).collect())
    assert got_bad == sorted((p, n, raw) for p, n, raw, _ in expected_bad)


def test_odd_records_round_trip(spark):
    # Made-up file for the test: quoted commas, doubled quotes, a line break inside quotes,
    # empty and quoted-empty fields, and malformed records.
    header = ",".join(LABEVENTS_COLUMNS)
    good_1 = '1,2,3,4,50912,2100-01-01 10:00:00,,"1,5",1.5,"mg/dL",,,"",ROUTINE,"said ""hi""\nthen left",P1'
    good_2 = '2,2,3,4,51265,"2100-01-01 11:00:00",2100-01-01 12:00:00,NaN,NaN,K/uL,150,450,abnormal,STAT,,'
    bad_fields = "3,2,3,4,50912,2100-01-01 10:00:00,,1,1,mg/dL,,,,,"
    bad_time = "4,2,3,4,50912,2100-13-01 10:00:00,,1,1,mg/dL,,,,,,"
    bad_id = "5x,2,3,4,50912,2100-01-01 10:00:00,,1,1,mg/dL,,,,,,"
    bad_width = "6,2,3,4,50912,2100-01-01 10:00:00,,1,1,mg/dL,,," + "f" * 11 + ",,,"
    body = "\n".join([header, good_1, good_2, bad_fields, bad_time, bad_id, bad_width]) + "\n"
    drops = spark.createDataFrame(
        [("stage/labevents/labevents_part_x.csv", dt.datetime(2026, 1, 1), body),
         ("stage/labevents/LABEVENTS_PART_x.csv", dt.datetime(2026, 1, 1), body)],
        LAB_FILE_DROPS_SCHEMA,
    )
    parsed = lab_files.parse_lab_files(drops)
    ok = sorted(lab_files.accepted_labs(parsed).collect(), key=lambda r: r.labevent_id)
    assert [r.labevent_id for r in ok] == [1, 2]
    assert ok[0].value == "1,5" and ok[0].flag is None and ok[0].storetime is None
    assert ok[0].comments == 'said "hi"\nthen left'
    assert math.isnan(ok[1].valuenum) and ok[1].comments is None
    bad = sorted((r.record_no, r.raw) for r in lab_files.rejected_records(parsed).collect())
    assert bad == [(3, bad_fields), (4, bad_time), (5, bad_id), (6, bad_width)]
    report = {r.path: r for r in lab_files.load_report(drops, parsed).collect()}
    assert report["stage/labevents/labevents_part_x.csv"].records == 6
    assert report["stage/labevents/LABEVENTS_PART_x.csv"].loaded == 0
    assert report["stage/labevents/LABEVENTS_PART_x.csv"].records is None


def test_whole_long_records_are_kept(spark):
    # Made-up record for the test: a quoted comment of 200,000 characters with commas.
    comment = '"' + "x," * 100000 + '"'
    body = ",".join(LABEVENTS_COLUMNS) + "\n1,2,3,4,50912,2100-01-01 10:00:00,,1,1,mg/dL,,,,," + comment + ",P\n"
    drops = spark.createDataFrame([("a/labevents_part_1.csv", dt.datetime(2026, 1, 1), body)], LAB_FILE_DROPS_SCHEMA)
    rows = lab_files.parse_lab_files(drops).select("record_no", "accepted", "raw").collect()
    assert [(r.record_no, r.accepted, len(r.raw)) for r in rows] == [(1, False, len(body.split("\n")[1]))]


def test_a_record_with_an_unclosed_quote_keeps_its_text(spark):
    body = 'header\n1,2\n3,"x",4,"never closed,\nand more\n'
    files = spark.createDataFrame([("p", None, body)], "path string, arrived_at timestamp, body string")
    assert [r.raw for r in lab_files.split_records(files).orderBy("record_no").collect()] == ["1,2", '3,"x",4,"never closed,\nand more']


def test_history_of_quarter_hourly_runs(spark):
    day = dt.datetime(2026, 3, 1)
    arrivals = {"a": "10:00:00.000000", "b": "10:00:00.000001", "c": "10:15:00.000000", "d": "11:59:59.000000", "decoy": "10:20:00.000000"}
    files = [(path, dt.datetime.combine(day, dt.time.fromisoformat(at)), "") for path, at in arrivals.items()]
    drops = spark.createDataFrame([*files, ("no arrival", None, "")], "path string, arrived_at timestamp_ntz, body string")
    report = spark.createDataFrame(
        [("a", 1, 5, 4, 1), ("b", 1, 3, 3, 0), ("c", 1, 2, 0, 2), ("d", 1, 0, 0, 0), ("decoy", 0, None, None, None), ("no arrival", 1, 9, 9, 0)],
        "path string, loaded int, records bigint, accepted bigint, rejected bigint",
    )
    history = lab_files.load_history(lab_files.reports_by_run(drops, report)).orderBy("run_at").collect()
    assert [tuple(run) for run in history] == [
        (day.replace(hour=10), 1, 0, 5, 4, 1),
        (day.replace(hour=10, minute=15), 2, 1, 5, 3, 2),
        (day.replace(hour=12), 1, 3, 0, 0, 0),
    ]
