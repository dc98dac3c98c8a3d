"""Source files load exactly, bad records of every table go to the quarantine, and a rerun replaces everything."""

import csv
import gzip
import io

import pytest
from pyspark.sql import functions as F

from icuflow.plans.jobs import build_from_source_files
from icuflow.sources.bronze import RAW_SCHEMAS, RAW_TABLES, RAW_WIDTHS
from icuflow.sources.source_files import BRONZE, SOURCE_FILES, LoadedTables
from icuflow.sources.store import TableStore

#: One value of each type that must read back unchanged.
GOOD = {"bigint": "12", "double": "-1.5E-7", "date": "2120-02-29", "timestamp_ntz": "2120-02-29 23:59:59.000001", "string": "x"}
#: Values that are not of the type, made up for the test.
BAD = {"bigint": "12a", "double": "1,5", "date": "2121-02-29", "timestamp_ntz": "2120-02-29 24:00:00"}


def records_of(table):
    """Good records of the table, and bad ones: each type wrong once, each text too long, a field too few and too many."""
    fields = [(f.name, f.dataType.simpleString()) for f in RAW_SCHEMAS[table].fields]
    widths = RAW_WIDTHS[table]
    plain = [GOOD[kind] for _, kind in fields]
    good = [plain, plain, [""] * len(fields)]
    bad = [plain[:-1], [*plain, ""]]
    for i, (name, kind) in enumerate(fields):
        if kind in BAD:
            bad.append([*plain[:i], BAD[kind], *plain[i + 1 :]])
        elif name in widths:
            good.append([*plain[:i], "é" * widths[name], *plain[i + 1 :]])
            bad.append([*plain[:i], "é" * (widths[name] + 1), *plain[i + 1 :]])
        if widths.get(name, 0) >= 20:
            good.append([*plain[:i], ' a "b",\r\n c\n', *plain[i + 1 :]])
    return fields, good, bad


def write(folder, table, *files):
    path = folder / SOURCE_FILES[table]
    path.mkdir(parents=True)
    for i, records in enumerate(files):
        text = io.StringIO(newline="")
        csv.writer(text, lineterminator="\n").writerows([RAW_SCHEMAS[table].fieldNames(), *records])
        (path / f"{i}.csv.gz").write_bytes(gzip.compress(text.getvalue().encode()))


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("delivery")
    for table in RAW_TABLES:
        _, good, bad = records_of(table)
        write(folder / "first", table, good, bad, [])
        write(folder / "second", table, good[:1])
    store = TableStore(spark, str(folder / "layers"))
    build_from_source_files(spark, str(folder / "first"), store)
    return folder, store


@pytest.mark.parametrize("table", RAW_TABLES)
def test_good_records_load_and_bad_ones_are_kept_apart(spark, loaded, table):
    fields, good, bad = records_of(table)
    _, store = loaded
    stored = LoadedTables(store).table(table)
    assert stored.schema == RAW_SCHEMAS[table]
    found = stored.select([F.col(name).cast("string") for name, _ in fields]).collect()
    assert sorted(map(str, map(list, found))) == sorted(str([value or None for value in record]) for record in good)

    rejected = store.read(BRONZE, "source_file_rejects").where(F.col("table_name") == table).collect()
    assert {r.source_file.rsplit("/", 1)[1] for r in rejected} == {"1.csv.gz"}
    assert sorted(next(csv.reader([r.record])) for r in rejected) == sorted(bad)
    report = store.read(BRONZE, "source_file_report").where(F.col("table_name") == table).first()
    assert tuple(report) == (table, len(good), len(bad))


def test_rerun_replaces_all_tables(spark, loaded):
    folder, store = loaded
    build_from_source_files(spark, str(folder / "second"), store)
    assert [LoadedTables(store).table(table).count() for table in RAW_TABLES] == [1] * len(RAW_TABLES)
    assert store.read(BRONZE, "source_file_rejects").isEmpty()
