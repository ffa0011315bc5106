"""Tests for backfill shuffles and edge cases. All licences and codes are synthetic."""

from tallyhouse.plans.permits.backfill import (
    backfill,
    conflicts,
    build_licence_candidates,
)
from tallyhouse.scratch import materialize
from tallyhouse.sources import schemas
from tests.support import assert_same_rows, create_df, get_physical_plan, settings

CODE_COLUMNS = ["builders_license", "prj_code_auto", "sub_prj_code_auto"]


def test_materialized_candidates_are_joined_without_reaggregation(spark):
    permits_df = create_df(spark, schemas.PERMITS, [("L",)])
    candidates_df = build_licence_candidates(
        create_df(spark, schemas.PERMIT_SOURCES, [("pair_1", "L", "P", "W")])
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_physical_plan(backfill(permits_df, materialize(candidates_df)))
    assert plan.count("Exchange") == 2 and "Aggregate" not in plan


def test_handles_null_empty_duplicate_and_skewed_licences(spark):
    permits_df = create_df(
        spark,
        schemas.PERMITS,
        [(None,), ("",), ("twice",), ("twice",), ("无",), ("blank", "P0", None)],
    )
    source_rows = [
        ("pair_1", None, "P1", "W1"),
        ("pair_1", "", "P2", "W2"),
        *[("pair_2", "twice", "P3", "W3")] * 2,
        *[("pair_1", "无", "P", f"W{i % 50}") for i in range(100)],
        ("pair_3", "无", "P4", "W4"),
        ("pair_1", "blank", None, None),
        ("pair_2", "unheld", None, "W5"),
        ("pair_2", "unheld", "P5", "W5"),
    ]
    sources_df = create_df(spark, schemas.PERMIT_SOURCES, source_rows)
    candidates_df = materialize(build_licence_candidates(sources_df))
    expected = [
        (None, None, None),
        ("", "P2", "W2"),
        *[("twice", "P3", "W3")] * 2,
        ("无", "P4", "W4"),
    ]
    assert_same_rows(
        backfill(permits_df, candidates_df).select(*CODE_COLUMNS),
        [*expected, ("blank", None, None)],
    )
    assert_same_rows(
        conflicts(permits_df, candidates_df),
        [(5, "pair_1", "无", 50, 100, 1), (6, "pair_2", "unheld", 2, 2, 0)],
    )
    assert_same_rows(
        backfill(permits_df, build_licence_candidates(sources_df.limit(0))), permits_df
    )
    assert_same_rows(
        backfill(permits_df, build_licence_candidates(sources_df, steps=[])), permits_df
    )
