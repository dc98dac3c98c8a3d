"""Stored tables: results read earlier stay valid while tables are rebuilt."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import types as T

from icuflow.plans import builds, jobs, loads
from icuflow.sources import lab_files
from icuflow.sources.bronze import RAW_TABLES
from icuflow.sources.ranges import RangedTable
from icuflow.sources.store import TableStore
from tests.compare import spark_rows


def test_earlier_results_survive_a_rebuild(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "layers"))
    first = store.replace(spark.range(3), "gold", "numbers")
    second = store.replace(spark.range(5), "gold", "numbers")
    assert (first.count(), second.count(), store.read("gold", "numbers").count()) == (3, 5, 5)


def test_temporary_tables_leave_one_build(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "layers"))
    for rows in (1, 2, 3):
        assert store.replace_temporary(spark.range(rows), "gold", "batch").count() == rows
    assert len(list((tmp_path / "layers/gold/batch").iterdir())) == 1


def test_builds_may_run_side_by_side(spark, tmp_path, data_root):
    store = TableStore(spark, str(tmp_path / "layers"))
    silver = builds.build_silver_layer(spark, f"{data_root}/sf0.001", store)
    with ThreadPoolExecutor() as pool:
        runs = [pool.submit(builds.build_sepsis_candidates, spark, f"{data_root}/sf0.001", store) for _ in range(2)]
        counts = [run.result().count() for run in runs]
    assert counts[0] == counts[1] > 0
    assert silver.count() == len(builds.SILVER_TABLES)


def growing_input(spark, folder, source):
    """Raw tables whose staged files arrive in three parts: none that loads, then some, then all. Yields after each."""
    data = folder / "data"
    data.mkdir()
    for table in RAW_TABLES:
        (data / f"{table}.parquet").symlink_to(f"{source}/{table}.parquet")
    drops = spark.read.parquet(f"{source}/lab_file_drops.parquet")
    loads_now = drops.path.rlike(lab_files.LAB_FILE_PATTERN)
    for part in (~loads_now, loads_now & drops.path.contains("00002"), loads_now & ~drops.path.contains("00002")):
        drops.where(part).write.mode("append").parquet(f"{data}/lab_file_drops.parquet")
        yield str(data)


def test_each_staged_file_is_merged_once(spark, tmp_path, data_root):
    source = f"{data_root}/odd"
    store, whole = (TableStore(spark, str(tmp_path / name)) for name in ("grown", "whole"))
    versions = []
    for data in growing_input(spark, tmp_path, source):
        merged = loads.upsert_lab_batch(spark, data, store)
        history = loads.lab_file_load_history(spark, data, store)
        versions.append(store.current_path("silver", loads.MERGED_LABS))
        if len(versions) == 1:
            assert spark_rows(merged) == spark_rows(jobs.clean_sofa_labs(spark, source)) and history.isEmpty()
        assert spark_rows(loads.upsert_lab_batch(spark, data, store)) == spark_rows(merged)
        assert store.current_path("silver", loads.MERGED_LABS) == versions[-1]
    assert len(set(versions)) == 3
    assert spark_rows(merged) == spark_rows(loads.upsert_lab_batch(spark, source, whole))
    assert spark_rows(history) == spark_rows(loads.lab_file_load_history(spark, source, whole))


def test_merge_rewrites_only_the_ranges_it_touches(spark, tmp_path):
    schema = T.StructType().add("id", "long").add("value", "string")
    table = RangedTable(TableStore(spark, str(tmp_path)), "silver", "labs", "id", schema)
    assert table.ledger() is None
    base = spark.createDataFrame([*[(i, "a") for i in range(100)], (None, "n"), (-5, "m")], schema)
    ledger = table.new_ledger("base", base, rows_per_range=10)
    first = table.write(base, ledger, [], frozenset())
    assert len(first.folders) >= 9 and spark_rows(table.read(first)) == spark_rows(base)

    changes = spark.createDataFrame([(3, "b"), (10**6, "new")], schema)
    touched = table.touched(first, changes)
    kept = table.read(first, touched).where("id <> 3")
    second = table.write(kept.union(changes), first, touched, frozenset({"file"}))
    moved = {name for name in second.folders if second.folders[name] != first.folders.get(name)}
    assert moved == set(touched) and len(touched) == 2
    assert table.ledger() == second and second.merged == {"file"}
    assert {(r.id, r.value) for r in table.read(second).collect()} == {
        *[(i, "b" if i == 3 else "a") for i in range(100)], (None, "n"), (-5, "m"), (10**6, "new")
    }
    assert table.read(first).count() == 102


def test_ranges_of_an_empty_table(spark, tmp_path):
    schema = T.StructType().add("id", "long")
    table = RangedTable(TableStore(spark, str(tmp_path)), "silver", "labs", "id", schema)
    empty = spark.createDataFrame([], schema)
    ledger = table.write(empty, table.new_ledger("base", empty), [], frozenset())
    assert table.read(ledger).isEmpty() and table.touched(ledger, empty) == []
