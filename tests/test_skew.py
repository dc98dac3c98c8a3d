"""Hot-key splitting changes no answer: jobs equal their reference SQL with a tiny per-task limit."""

import pytest

from icuflow.operators.reference_sql import oracle_queries
from icuflow.operators.skew import ROWS_PER_TASK_KEY, salted_join
from icuflow.plans import jobs
from tests.compare import diff, duckdb_rows, spark_rows

SPLIT_JOBS = ["nearest_stay", "nearest_stay_quality", "labs_in_first_day", "first_day_sepsis", "fact_sofa_lab"]


@pytest.fixture
def tiny_tasks(spark):
    spark.conf.set(ROWS_PER_TASK_KEY, "7")
    yield
    spark.conf.unset(ROWS_PER_TASK_KEY)


@pytest.mark.parametrize("name", [n for n in SPLIT_JOBS if n in oracle_queries()])
def test_split_joins_keep_answers(spark, data_root, tiny_tasks, name):
    data_dir = f"{data_root}/odd"
    _, got = spark_rows(getattr(jobs, name)(spark, data_dir))
    _, expected = duckdb_rows(data_dir, oracle_queries()[name])
    assert got == expected, diff(got, expected)


def test_salted_join_pairs_every_row_once(spark):
    large = spark.createDataFrame([(1, i) for i in range(50)] + [(2, 0), (None, 1)], "k bigint, v bigint")
    small = spark.createDataFrame([(1, "a"), (1, "b"), (3, "c"), (None, "d")], "sk bigint, w string")
    inner = salted_join(large, small, ["k"], ["v"], small_keys=["sk"], limit=4)
    assert inner.count() == 100
    left = salted_join(large, small, ["k"], ["v"], how="left", small_keys=["sk"], limit=4)
    assert left.count() == 102
    assert left.where("k = 2").first().w is None


def test_splitting_can_be_turned_off(spark):
    large = spark.createDataFrame([(1, i) for i in range(20)], "k bigint, v bigint")
    small = spark.createDataFrame([(1, "a")], "sk bigint, w string")
    assert salted_join(large, small, ["k"], ["v"], small_keys=["sk"], limit=0).count() == 20
    assert salted_join(large, small, ["k"], ["v"], small_keys=["sk"], limit=3).count() == 20
