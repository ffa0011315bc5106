"""Test invariants shared by all queries."""

import re

import pytest

from tallyhouse.catalog import discover_queries
from tests.support import get_physical_plan

QUERIES = discover_queries()

# Grand totals and per-phase or per-table rows are returned even for empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "user_activation_rollup": 7,
    "approval_workload_rollup": 1,
    "truncate_and_reload": 3,
    "row_count_collection": 12,
}

# All other queries are tested on ``warehouse``, which checks their plans on non-empty data, with and without splitting.
SAMPLE_ONLY_QUERIES = [
    "step_failure_model",
    "stream_flow_refresh",
    "stream_table_dependencies",
]


@pytest.mark.usefixtures("scalable_plans")
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_has_scalable_plans_and_handles_empty_tables(
    spark, empty_warehouse, name
):
    assert len(
        QUERIES[name](spark, empty_warehouse).collect()
    ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.mark.usefixtures("scalable_plans", "split_everything")
@pytest.mark.parametrize("name", SAMPLE_ONLY_QUERIES)
def test_query_has_scalable_plans_when_splitting_edge_case_data(
    spark, awkward_warehouse, name
):
    assert QUERIES[name](spark, awkward_warehouse).collect()


@pytest.mark.usefixtures("scalable_plans")
def test_plan_check_detects_cross_join(spark):
    with pytest.raises(AssertionError, match="all pairs"):
        spark.range(2).crossJoin(spark.range(2)).collect()


@pytest.mark.parametrize(
    "name",
    ["slowest_steps", "step_health", "runtime_regressions", "overlapping_writes"],
)
def test_run_reports_push_down_filters_and_prune_sql_code(spark, empty_warehouse, name):
    scans = re.findall(
        "FileScan.*", get_physical_plan(QUERIES[name](spark, empty_warehouse))
    )
    assert scans and not any(
        "sql_code" in scan or "PushedFilters: []" in scan for scan in scans
    )
