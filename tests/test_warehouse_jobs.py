"""Test the options, reruns and auxiliary tables of the approval, permit, staff and certificate jobs."""

import uuid
from datetime import datetime, timedelta

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse.plans.approvals import jobs as approvals
from tallyhouse.plans.certificates.fields import conform_to_schema
from tallyhouse.plans.certificates.scale import building_scale
from tallyhouse.plans.expected import expected_sql
from tallyhouse.plans.permits import jobs as permits
from tallyhouse.plans.permits.backfill import (
    BackfillStep,
    backfill,
    build_licence_candidates,
)
from tallyhouse.plans.permits.matching import MatchRule, match_registry
from tallyhouse.plans.staff import queries as staff_queries
from tallyhouse.plans.staff.jobs import ACTIVATION_SCHEMA, load_activation
from tallyhouse.sources import schemas
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.inputs import read_input, read_inputs
from tallyhouse.sources.parquet_table import ParquetTable, create_scratch_table
from tallyhouse.sources.table import Load, Retry, SchemaMismatch, WriteFailedError
from tests.support import assert_same_rows, fail_once, create_df, warehouse_database

RUN_TIME = datetime(2024, 1, 30, 12)


def expected(warehouse_path: str, query_name: str):
    return warehouse_database(warehouse_path).sql(expected_sql(query_name)).fetchall()


def test_status_load_resolves_columns_by_position(spark, awkward_warehouse):
    input_dfs = read_inputs(
        spark, awkward_warehouse, "approval_items", "approval_history", "flow_defs"
    )
    renamed_table = create_scratch_table(spark, "status").create(
        approvals.STATUS_SCHEMA.replace(" string", "_text string")
    )
    approvals.load_status(*input_dfs, renamed_table)
    assert "works_code_text" in renamed_table.read().columns
    assert_same_rows(
        renamed_table.read(), expected(awkward_warehouse, "latest_approval_status")
    )

    incompatible_table = create_scratch_table(spark, "status").create(
        approvals.STATUS_SCHEMA.replace("bigint", "date")
    )
    with pytest.raises(SchemaMismatch, match="serial_no"):
        approvals.load_status(*input_dfs, incompatible_table)


def test_merge_actions_handles_repeated_failed_and_out_of_order_loads(
    spark, awkward_warehouse, tmp_path, monkeypatch
):
    history_df = read_input(spark, awkward_warehouse, "approval_history")
    first_df, second_df, third_df = (
        history_df.where(F.col("serial_no") % 3 == batch_index)
        for batch_index in range(3)
    )
    latest_actions = ParquetTable(spark, str(tmp_path), retry=Retry(attempts=1))
    approvals.merge_actions(third_df, latest_actions)
    fail_once(monkeypatch, Folder, "publish_text", ConnectionError())
    with pytest.raises(WriteFailedError):
        approvals.merge_actions(first_df, latest_actions, Load("first"))
    approvals.merge_actions(first_df, latest_actions, Load("first"))
    for batch_df in [third_df, second_df]:
        approvals.merge_actions(batch_df, latest_actions)
    assert_same_rows(
        latest_actions.read(), expected(awkward_warehouse, "latest_action_merge")
    )


def test_backfill_step_sets_both_codes_together(spark):
    permits_df = create_df(
        spark,
        schemas.PERMITS,
        [("half",), ("kept", "P0", "W0"), ("overridden", "P0", "W0")],
    )
    source_rows = [
        ("pair_1", "half", "P1", None),
        ("pair_2", "half", "P2", "W2"),
        ("pair_1", "kept", "P1", "W1"),
        ("override", "overridden", None, "W9"),
    ]
    backfilled_df = backfill(
        permits_df,
        build_licence_candidates(create_df(spark, schemas.PERMIT_SOURCES, source_rows)),
    )
    expected_codes = [
        ("half", "P2", "W2"),
        ("kept", "P0", "W0"),
        ("overridden", None, "W9"),
    ]
    assert_same_rows(
        backfilled_df.select("builders_license", "prj_code_auto", "sub_prj_code_auto"),
        expected_codes,
    )


def test_strict_backfill_fails_on_conflict_only_when_permit_needs_codes(spark):
    sources_df = create_df(
        spark,
        schemas.PERMIT_SOURCES,
        [("own", "L1", "P1", "W1"), ("own", "L1", "P2", "W2")],
    )
    candidates = build_licence_candidates(sources_df, [BackfillStep("own")])
    with_codes_df = create_df(spark, schemas.PERMITS, [("L1", "P0", "W0")])
    missing_codes_df = create_df(spark, schemas.PERMITS, [("L1",)])
    assert_same_rows(backfill(with_codes_df, candidates, strict=True), with_codes_df)
    assert_same_rows(backfill(missing_codes_df, candidates), missing_codes_df)
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="step 1 has several pairs for L1"
    ):
        backfill(missing_codes_df, candidates, strict=True).collect()


def test_match_registry_accepts_custom_rules(spark):
    permits_df = create_df(
        spark, schemas.PERMITS, [{"prj_code_force": "P", "sub_prj_name": "厂房"}]
    )
    registry_rows = [
        ("P", None, "B", "厂房"),
        ("P", None, "A", "厂房"),
        ("Q", None, "0", "厂房"),
    ]
    registry_df = create_df(spark, schemas.PROJECT_REGISTRY, registry_rows)
    project_join_keys = (
        F.coalesce("prj_code_auto", "prj_code_force"),
        F.col("project_code"),
    )
    rule = MatchRule(
        "sub_prj_code_force",
        "works_code",
        [project_join_keys, (F.col("sub_prj_name"), F.col("works_name"))],
    )
    assert match_registry(permits_df, registry_df).first().sub_prj_code_force is None
    assert (
        match_registry(permits_df, registry_df, [rule]).first().sub_prj_code_force
        == "A"
    )


def test_retried_in_place_refresh_adds_manual_permits_once(
    spark, awkward_warehouse, monkeypatch
):
    permits_df, sources_df, registry_df = read_inputs(
        spark, awkward_warehouse, "permits", "permit_sources", "project_registry"
    )
    target = create_scratch_table(spark, "permits")
    rejects = create_scratch_table(spark, "rejects")
    target.append(permits_df)

    fail_once(monkeypatch, target, "replace", ConnectionError(), after=True)
    with pytest.raises(ConnectionError):
        permits.refresh_permits(
            target.read(),
            sources_df,
            registry_df,
            target,
            rejects,
            load=Load("january"),
        )
    permits.refresh_permits(
        target.read(), sources_df, registry_df, target, rejects, load=Load("january")
    )
    assert_same_rows(target.read(), expected(awkward_warehouse, "permit_code_refresh"))
    assert_same_rows(rejects.read(), expected(awkward_warehouse, "backfill_conflicts"))


def test_activation_rollup_repeats_counts_for_seven_days(spark, warehouse):
    rollup_df = staff_queries.user_activation_rollup(spark, warehouse)
    audit_values = ("sjzt", RUN_TIME, "sjzt", RUN_TIME, 0)
    assert_same_rows(
        rollup_df.drop("id"),
        [
            (
                grain,
                "seven_days",
                *counts,
                datetime(2024, 1, 24) + timedelta(days=day_offset),
                *audit_values,
            )
            for grain, *counts in expected(warehouse, "activation_counts")
            for day_offset in range(7)
        ],
    )
    assert len({uuid.UUID(row.id) for row in rollup_df.collect()}) == rollup_df.count()


def test_activation_load_resolves_columns_by_name_and_is_idempotent_per_run_time(spark):
    base_record_types = [
        "person",
        "work_info",
        "company_member",
        "project_member",
        "project",
    ]
    activities_by_person = {
        "both": ["exam", "training"],
        "examined": ["exam"],
        "trained without exam": ["training"],
    }
    rows = [
        (record_type, person, "company", "project", 0)
        for person, activities in activities_by_person.items()
        for record_type in base_record_types + activities
    ]
    staff_df = create_df(spark, schemas.STAFF_RECORDS, rows)
    table = create_scratch_table(spark, "activation")
    table.create(", ".join(reversed(["remark string", *ACTIVATION_SCHEMA.split(",")])))
    for run_time in [RUN_TIME, RUN_TIME, RUN_TIME + timedelta(days=1)]:
        load_activation(staff_df, table, run_time, actor="night shift")
    assert_same_rows(
        table.read().select("input_users", "user_activation", "creator_id"),
        [(3, 3, "night shift")] * 42,
    )


def test_certificate_columns_and_default_value_are_configurable(spark):
    entries = [("甲", "first"), ("甲", "last"), ("乙", None), None]
    certificates_df = create_df(
        spark, schemas.CERTIFICATES, [{"id": 1, "entries": entries}, {"id": 2}]
    )
    conformed_df = conform_to_schema(
        certificates_df, {"a": "甲", "b": "乙", "c": "丙", "id": None}, default="n/a"
    )
    assert_same_rows(conformed_df, [("last", None, "n/a", 1), ("n/a", "n/a", "n/a", 2)])


def test_key_aliases_can_be_extended(spark):
    certificates_df = create_df(
        spark,
        schemas.CERTIFICATES,
        [(1, None, "建筑面积：5㎡，总面积：7㎡，地下：2层，车位：30个")],
    )
    assert building_scale(certificates_df).select(
        "floor_area", "floors_below"
    ).first() == (5, None)
    extended_df = building_scale(
        certificates_df,
        {"floor_area": ["总面积"], "floors_below": ["地下"], "parking": ["车位"]},
    )
    assert extended_df.select("floor_area", "floors_below", "parking").first() == (
        7,
        2,
        30,
    )
