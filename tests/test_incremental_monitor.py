"""Test the incremental monitor against full recomputation and with an idle stream."""

import time
from collections.abc import Callable
from datetime import datetime, timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest

from tallyhouse.plans.volumes.alerts import row_count_alerts
from tallyhouse.plans.volumes.incremental import IncrementalMonitor
from tallyhouse.plans.volumes.jobs import SNAPSHOT_LAYOUT
from tallyhouse.plans.volumes.snapshots import MonitorConfig
from tallyhouse.sources import schemas
from tallyhouse.sources.parquet_table import create_scratch_table
from tallyhouse.sources.table import Load
from tallyhouse.streaming.monitor import create_snapshot_feed, monitor_row_counts
from tests.support import create_arrow_table, assert_same_rows, fail_once, create_df

NOON = datetime(2024, 1, 30, 12)
HOUR, DAY = timedelta(hours=1), timedelta(days=1)

_ids = count()


def snapshot(
    table: str, row_count: int, create_time: datetime, warning_type: str | None = None
) -> dict:
    return {
        "id": next(_ids),
        "table_name": table,
        "row_count": row_count,
        "create_time": create_time,
        "warning_type": warning_type,
    }


class MonitorHarness:
    """Run an incremental monitor and check its warnings against a full recomputation after every refresh."""

    def __init__(self, spark, tables: list[str]):
        self.spark = spark
        self.limits = dict.fromkeys(tables, 30.0)
        self.loads = count()
        snapshots = create_scratch_table(spark, "snapshots", SNAPSHOT_LAYOUT)
        self.monitor = IncrementalMonitor(
            snapshots,
            create_scratch_table(spark, "warnings"),
            create_scratch_table(spark, "timers"),
        )

    def refresh(self, config: MonitorConfig, *new_snapshots: dict) -> int:
        rules_df = create_df(self.spark, schemas.ROW_RULES, self.limits.items())
        batch_df = create_df(self.spark, schemas.ROW_SNAPSHOTS, new_snapshots)
        evaluated_count = self.monitor.refresh(
            batch_df, Load("feed", next(self.loads)), rules_df, config
        )
        assert_same_rows(
            self.monitor.warnings.read(),
            row_count_alerts(self.monitor.snapshots.read(), rules_df, config),
        )
        return evaluated_count

    def labels(self) -> dict:
        rows = self.monitor.snapshots.read().where("warning_type IS NOT NULL").collect()
        return {(row.table_name, row.create_time): row.warning_type for row in rows}

    def revisions(self) -> list[int]:
        return [table.revision for table in vars(self.monitor).values()]


@pytest.mark.usefixtures("scalable_plans")
def test_refresh_reevaluates_only_affected_tables(spark):
    harness = MonitorHarness(spark, list("abc"))
    history = [
        snapshot(name, row_count, ts, "note")
        for name in "abcd"
        for row_count, ts in [(9, NOON - DAY), (1, NOON - HOUR)]
    ]
    assert harness.refresh(MonitorConfig(NOON), *history) == 3
    assert [harness.labels()[name, NOON - HOUR] for name in "ad"] == [
        "today_less",
        "note",
    ]

    revisions_before = harness.revisions()
    assert (
        harness.refresh(MonitorConfig(NOON + HOUR)) == 0
        and harness.revisions() == revisions_before
    )

    assert (
        harness.refresh(MonitorConfig(NOON + HOUR), snapshot("a", 1, NOON - 2 * HOUR))
        == 1
    )
    harness.limits = {"a": 30.0, "b": 99.0}
    assert harness.refresh(MonitorConfig(NOON + HOUR)) == 2
    assert set(harness.labels().values()) == {"note"}
    assert harness.refresh(MonitorConfig(NOON + HOUR, lookback_days=0)) == 2


def test_advancing_clock_expires_warning_unmutes_table_and_labels_new_day(
    spark, monkeypatch
):
    def make_config(now: datetime) -> MonitorConfig:
        return MonitorConfig(now, stable_share=0.6)

    harness = MonitorHarness(spark, ["expiring", "muted", "early"])
    eight_days_ago = NOON - 8 * DAY
    expiring = snapshot("expiring", 9, eight_days_ago + HOUR), snapshot(
        "expiring", 1, NOON - DAY
    )
    muted = (
        snapshot("muted", 9, eight_days_ago + 2 * HOUR),
        snapshot("muted", 9, NOON - DAY),
        snapshot("muted", 1, NOON),
    )
    early = snapshot("early", 9, NOON - DAY), snapshot("early", 1, NOON + DAY)
    harness.refresh(make_config(NOON), *expiring, *muted, *early)
    assert (
        harness.refresh(make_config(NOON + HOUR - timedelta.resolution)) == 0
        and not harness.labels()
    )

    fail_once(monkeypatch, harness.monitor.warnings, "replace", ConnectionError())
    with pytest.raises(ConnectionError):
        harness.refresh(make_config(NOON + HOUR))
    assert_same_rows(
        harness.monitor.warnings.read().select("table_name"),
        [("expiring",), ("early",)],
    )
    assert harness.refresh(make_config(NOON + 2 * HOUR)) == 2
    assert_same_rows(
        harness.monitor.warnings.read().select("table_name"), [("muted",), ("early",)]
    )

    assert harness.refresh(make_config(NOON + 12 * HOUR)) == 1
    assert harness.labels() == {
        ("muted", NOON): "today_less",
        ("early", NOON + DAY): "today_less",
    }


def test_running_stream_expires_warning_without_new_files(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    rows = [snapshot("a", 9, NOON - DAY), snapshot("a", 1, NOON)]
    pq.write_table(
        create_arrow_table(schemas.ROW_SNAPSHOTS, rows),
        tmp_path / "landing" / "only.parquet",
    )
    feed = create_snapshot_feed(
        spark,
        str(tmp_path / "landing"),
        str(tmp_path / "checkpoint"),
        timedelta(seconds=1),
    )
    snapshots, warnings, conflicts = (
        create_scratch_table(spark, name)
        for name in ("snapshots", "warnings", "conflicts")
    )
    rules_df = create_df(spark, schemas.ROW_RULES, [("a", 30.0)])
    clock = [NOON]
    query = monitor_row_counts(
        feed, rules_df, snapshots, warnings, lambda: MonitorConfig(clock[-1]), conflicts
    )

    def wait_until(condition: Callable[[], bool]) -> None:
        deadline = time.monotonic() + 120
        while not condition():
            assert not query.awaitTermination(0.5) and time.monotonic() < deadline

    try:
        wait_until(lambda: warnings.revision == 2)
        assert warnings.read().count() == 1
        clock.append(NOON + 7 * DAY)
        wait_until(lambda: warnings.revision == 3)
    finally:
        query.stop()
    assert warnings.read().isEmpty() and snapshots.read().count() == 2
