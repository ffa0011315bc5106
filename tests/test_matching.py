"""Test shuffle behavior and edge cases in registry matching. All names and codes are synthetic."""

import re

from tallyhouse.functions.text import composite_key
from tallyhouse.plans.permits.matching import default_rules, match_registry
from tallyhouse.sources import schemas
from tests.support import assert_same_rows, create_df, get_physical_plan, settings


def test_join_keys_exclude_address_for_long_names(spark):
    registry = create_df(
        spark, schemas.PROJECT_REGISTRY, [("P", "a" * 4, "W", "b" * 11, "street", "N")]
    )
    join_keys = registry.select(
        *(
            composite_key([registry_key for _, registry_key in rule.keys])
            for rule in default_rules()
        )
    ).first()
    assert not any("street" in key for key in join_keys if key)


def test_join_key_shared_by_multiple_rules_is_shuffled_once(spark):
    permits = create_df(spark, schemas.PERMITS, [("L",)])
    registry = create_df(spark, schemas.PROJECT_REGISTRY, [("P",)])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        shuffles = re.findall(
            "Exchange .*", get_physical_plan(match_registry(permits, registry))
        )
    assert shuffles and not any("rule_no" in shuffle for shuffle in shuffles)


def test_handles_null_empty_duplicate_and_boundary_length_names(spark):
    registry_rows = [
        ("P1", "abc", "W1", "a-b-c-d-e-f-g-h-i-j", "street", "N1"),
        ("P2", "a long shared name", "W3", "annex", None, None),
        ("P2", None, "W2", "an-nex", None, None),
        ("P3", "", "W4", "--", "", None),
        (None, None, None, None, None, None),
    ]
    cases = [
        (
            {
                "prj_name": "abc",
                "sub_prj_name": "abcdefghij",
                "construction_address": "street",
            },
            "P1",
            "W1",
        ),
        ({"prj_name": "abc", "sub_prj_name": "abcdefghij"}, None, None),
        (
            {"prj_name": "", "sub_prj_name": "--", "construction_address": ""},
            "P3",
            None,
        ),
        ({"prj_land_planning_permit": "a long shared name"}, None, None),
        (
            {"prj_name": "a long shared name", "prj_land_planning_permit": "N1"},
            "P2",
            None,
        ),
        ({"prj_code_auto": "P2", "sub_prj_name": "annex"}, None, "W3"),
        ({"prj_code_auto": "P2", "sub_prj_name": "ann ex"}, None, "W2"),
        ({"prj_code_force": "kept", "prj_land_planning_permit": "N1"}, "kept", None),
        ({}, None, None),
    ] * 2
    permits = create_df(
        spark, schemas.PERMITS, [permit for permit, _, _ in cases]
    ).repartition(5)
    expected = [
        permit | {"prj_code_force": project, "sub_prj_code_force": subproject}
        for permit, project, subproject in cases
    ]
    registry = create_df(spark, schemas.PROJECT_REGISTRY, registry_rows * 2)
    assert_same_rows(
        match_registry(permits, registry), create_df(spark, schemas.PERMITS, expected)
    )
    assert_same_rows(match_registry(permits, registry.limit(0)), permits)
