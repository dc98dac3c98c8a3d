"""Physical plans: no pair explosions or Python in the cohort queries; filters reach the scan."""

import pytest

from icuflow.plans import jobs

QUERIES = [
    "first_day_sepsis",
    "shared_critical_patients",
    "infected_without_labs",
    "lab_stats_by_gender",
    "graph_first_day_sepsis",
    "graph_shared_critical_patients",
    "graph_infected_without_labs",
    "graph_lab_stats_by_gender",
    "nearest_stay",
    "sepsis_candidates",
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_no_nested_loops_cartesian_or_python(spark, data_root, name):
    text = plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text, name


def test_lab_filters_are_pushed_to_the_scan(spark, data_root):
    df = jobs.clean_sofa_labs(spark, f"{data_root}/sf0.001")
    text = plan(df)
    assert "PushedFilters: [In(itemid" in text or "PushedFilters: [IsNotNull" in text
    assert "In(itemid" in text


def test_nearest_stay_reads_the_labs_once_and_sorts_no_aggregate(spark, data_root):
    text = plan(jobs.nearest_stay(spark, f"{data_root}/sf0.001"))
    assert text.count("labevents.parquet") == 1 and "SortAggregate" not in text
