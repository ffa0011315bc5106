"""Test the row-count monitor on time series with manually calculated expected results."""

import math
from datetime import datetime, timedelta

import pytest

from tallyhouse.plans.volumes import alerts, jobs
from tallyhouse.plans.volumes.collection import collect_row_counts
from tallyhouse.plans.volumes.snapshots import MonitorConfig
from tallyhouse.sources import schemas
from tallyhouse.sources.parquet_table import create_scratch_table
from tests.support import assert_same_rows, fail_once, create_df, to_sorted_tuples

RUN_TIME = datetime(2024, 1, 30, 12)
THIS_MORNING = datetime(2024, 1, 30, 6)

# Daily row counts, newest first.
ROW_COUNT_SERIES = {
    "grow": [150, 100, 100],
    "shrink": [50, 100, 90],
    "mild": [110, 100],
    "stuck": [100, 100, 100, 80],
    "once": [100, 100, 10],
    "flat": [100, 100, 100],
    "single": [100],
    "to_zero": [0, 5],
    "from_zero": [5, 0],
    "old_change": [100] * 8 + [80],
    "dwd_x": [1, 100],
    "no_rule": [1, 100],
    "two_rules": [1, 100],
}
EXPECTED_ALERTS = {
    "grow": (0, 50.0, 0.0, "today_more"),
    "shrink": (0, 0.0, 50.0, "today_less"),
    "mild": (0, 0.0, 0.0, None),
    "stuck": (2, 0.0, 0.0, "equal_2"),
    "once": (1, 0.0, 0.0, None),
    "to_zero": (0, 0.0, 100.0, "today_less"),
    "from_zero": (0, math.inf, 0.0, "today_more"),
}
EXPECTED_LABELS = [
    (name, THIS_MORNING, alert[-1])
    for name, alert in EXPECTED_ALERTS.items()
    if alert[-1]
]


@pytest.fixture
def snapshots(spark):
    counts = [
        (name, count, THIS_MORNING - timedelta(days=days_ago))
        for name, series in ROW_COUNT_SERIES.items()
        for days_ago, count in enumerate(series)
    ]
    return create_df(
        spark,
        schemas.ROW_SNAPSHOTS,
        [(row_id, 1, *count) for row_id, count in enumerate(counts)],
    )


@pytest.fixture
def rules(spark):
    default_rules = [
        (name, 30.0, 50.0, 1)
        for name in [*ROW_COUNT_SERIES, "grow"]
        if name != "no_rule"
    ]
    return create_df(
        spark, schemas.ROW_RULES, [*default_rules, ("two_rules", 30.0, 50.0, 2)]
    )


def collect_alerts_by_table(snapshots, rules, config: MonitorConfig) -> dict:
    alerts_df = alerts.row_count_alerts(snapshots, rules, config)
    rows = alerts_df.select(
        "table_name", *alerts.ALERT_METRICS, alerts.alert_label(config)
    ).collect()
    return {name: tuple(alert) for name, *alert in rows}


def labels(table):
    return table.read().select("table_name", "create_time", "warning_type").dropna()


def test_alerts_with_default_config(snapshots, rules):
    assert (
        collect_alerts_by_table(snapshots, rules, MonitorConfig(RUN_TIME))
        == EXPECTED_ALERTS
    )


def test_alerts_with_custom_config(snapshots, rules):
    actual = collect_alerts_by_table(
        snapshots,
        rules,
        MonitorConfig(
            RUN_TIME, lookback_days=8, excluded_prefix="", tolerated_repeats=2
        ),
    )
    changed_alerts = {
        "old_change": (7, 0, 0, "equal_7"),
        "dwd_x": (0, 0, 99, "today_less"),
        "stuck": (2, 0, 0, None),
    }
    assert actual == EXPECTED_ALERTS | changed_alerts


def test_stable_share_suppresses_alerts_for_stable_tables(snapshots, rules):
    assert set(EXPECTED_ALERTS) - set(
        collect_alerts_by_table(
            snapshots, rules, MonitorConfig(RUN_TIME, stable_share=0.75)
        )
    ) == {"stuck"}


def test_stable_tables_require_minimum_share_of_snapshots_at_max_count(spark):
    series = {
        "nine": [100] * 9 + [80],
        "eight": [100] * 8 + [80],
        "at_minimum": [80] * 9 + [100],
        "one": [5],
    }
    counts = [(name, count) for name, values in series.items() for count in values]
    rows = [(row_id, 1, *count, THIS_MORNING) for row_id, count in enumerate(counts)]
    stable_df = alerts.stable_tables(
        create_df(spark, schemas.ROW_SNAPSHOTS, rows),
        MonitorConfig(RUN_TIME, stable_share=0.9),
    )
    assert_same_rows(
        stable_df, [("nine", 10, 100, 9, 0.9, False), ("one", 1, 5, 1, 1.0, True)]
    )


@pytest.fixture
def conflicts(spark):
    return create_scratch_table(spark, "conflicts")


def test_conflicting_rules_are_reported(spark, snapshots, rules, conflicts):
    jobs.refresh_warnings(
        snapshots,
        rules,
        create_scratch_table(spark, "warnings"),
        MonitorConfig(RUN_TIME),
        conflicts,
    )
    assert_same_rows(conflicts.read(), [("two_rules", 2)])


def test_rerun_recovers_from_partial_failure_and_is_idempotent(
    spark, snapshots, rules, conflicts, monkeypatch
):
    snapshot_table = create_scratch_table(spark, "snapshots", jobs.SNAPSHOT_LAYOUT)
    warning_table = create_scratch_table(spark, "warnings")
    snapshot_table.append(snapshots)
    fail_once(monkeypatch, snapshot_table, "revise_day", ConnectionError())
    with pytest.raises(ConnectionError):
        jobs.monitor_pass(
            snapshot_table, rules, warning_table, MonitorConfig(RUN_TIME), conflicts
        )
    assert warning_table.read().count() == len(EXPECTED_ALERTS)
    assert_same_rows(snapshot_table.read(), snapshots)

    jobs.monitor_pass(
        snapshot_table, rules, warning_table, MonitorConfig(RUN_TIME), conflicts
    )
    assert_same_rows(labels(snapshot_table), EXPECTED_LABELS)
    rows_after_retry = to_sorted_tuples(snapshot_table.read())
    jobs.monitor_pass(
        snapshot_table, rules, warning_table, MonitorConfig(RUN_TIME), conflicts
    )
    assert_same_rows(snapshot_table.read(), rows_after_retry)


def test_unreadable_table_is_reported_and_counted_on_retry(spark, tmp_path):
    snapshot_table = create_scratch_table(spark, "snapshots")

    def run_collection() -> list[str]:
        return collect_row_counts(
            ["a", "b"],
            lambda name: spark.read.parquet(str(tmp_path / name)),
            snapshot_table,
            RUN_TIME,
        )

    spark.range(0).write.parquet(str(tmp_path / "b"))
    assert run_collection() == ["a"]
    spark.range(3).write.parquet(str(tmp_path / "a"))
    assert run_collection() == run_collection() == []
    assert_same_rows(
        snapshot_table.read().select("id", "table_name", "row_count"),
        [(1, "b", 0), (2, "a", 3)],
    )
