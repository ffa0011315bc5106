"""Incremental monitoring that re-evaluates only the tables whose alerts may have changed.

An alert depends on a table's snapshots, its rule and the run time, so a *timer* is stored alongside the warnings for
each table with a rule. It records a hash of the thresholds and config last used, and when the next time-based
evaluation is due: when the table's oldest snapshot leaves the lookback window, or at the start of a day for which it
already has a snapshot to label.
"""

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import to_calendar_date, timestamp_ntz_literal
from tallyhouse.operators.joins import skew_join
from tallyhouse.plans.volumes.alerts import (
    label_snapshots,
    row_count_alerts,
    aggregate_rules_by_table,
)
from tallyhouse.plans.volumes.snapshots import TABLE, MonitorConfig
from tallyhouse.scratch import materialize
from tallyhouse.sources import schemas
from tallyhouse.sources.table import Load, Table

# Column that preserves the original ``warning_type`` a snapshot had at ingestion.
ARRIVAL_BATCH_COLUMN = "arrived_with"

_TIMER_COLUMN_TYPES = {
    "table_name": "string",
    "basis": "bigint",
    "judged_at": "timestamp_ntz",
    "due_at": "timestamp_ntz",
}
_WARNINGS_SCHEMA = """
    id bigint, table_id bigint, table_name string, is_equal_value int, is_over_more double, is_over_less double,
    create_time timestamp_ntz, row_count bigint
"""


@dataclass(frozen=True)
class IncrementalMonitor:
    """State tables for the incremental monitor. They must be retained or reset together."""

    snapshots: Table
    warnings: Table
    timers: Table

    def __post_init__(self) -> None:
        self.snapshots.create(f"{schemas.ROW_SNAPSHOTS}, {ARRIVAL_BATCH_COLUMN} string")
        self.warnings.create(_WARNINGS_SCHEMA)
        self.timers.create(", ".join(map(" ".join, _TIMER_COLUMN_TYPES.items())))

    def refresh(
        self,
        new_snapshots: DataFrame,
        load_id: Load,
        rules: DataFrame,
        config: MonitorConfig,
    ) -> int:
        """Store any ``new_snapshots`` and update warnings and labels as of ``config.run_time``.

        The results match a full recompute over the snapshots as ingested, so a warning invalidated by late-arriving
        data is retracted. Returns the number of tables evaluated. Timers are written last, so a failed refresh
        leaves the same tables due and can be completed by retrying with the same ``load_id``.
        """
        new_snapshots = new_snapshots.withColumn(
            ARRIVAL_BATCH_COLUMN, F.col("warning_type")
        )
        timers = materialize(
            _flag_due_timers(self.timers.read(), new_snapshots, rules, config)
        )
        due_timers = timers.where("is_due")
        unchanged_timers = timers.where("NOT is_due").select(*_TIMER_COLUMN_TYPES)
        if due_count := due_timers.count():
            history = materialize(self._history(due_timers, new_snapshots, config))
            retained_warnings = skew_join(
                self.warnings.read(),
                unchanged_timers.select(*TABLE),
                TABLE,
                "left_semi",
            )
            self.warnings.replace(
                retained_warnings.unionByName(
                    row_count_alerts(history, rules, config), True
                )
            )
            self._relabel(history.where("is_stored").drop("is_stored"), config)
        # Label new snapshots before appending, so the day's files are rewritten only if an existing snapshot changes.
        if not new_snapshots.isEmpty():
            self.snapshots.append(
                label_snapshots(new_snapshots, self.warnings.read(), config), load_id
            )
        if due_count:
            self.timers.replace(
                unchanged_timers.unionByName(
                    _reschedule_timers(due_timers, history, config)
                )
            )
        return due_count

    def _history(
        self, tables: DataFrame, new_snapshots: DataFrame, config: MonitorConfig
    ) -> DataFrame:
        """Return snapshots of ``tables`` in the lookback window, deduplicating new ones stored by an earlier attempt."""
        recent_stored = self.snapshots.read_after("create_time", config.start)
        recent_incoming = new_snapshots.where(
            F.col("create_time") > timestamp_ntz_literal(config.start)
        )
        stored, incoming = (
            skew_join(df, tables.select(*TABLE), TABLE, "left_semi")
            for df in (recent_stored, recent_incoming)
        )
        return stored.withColumn("is_stored", F.lit(True)).unionByName(
            incoming.join(stored, "id", "left_anti"), True
        )

    def _relabel(self, history: DataFrame, config: MonitorConfig) -> None:
        """Upsert only the snapshots from the run date whose label has changed."""
        todays_snapshots = history.where(
            to_calendar_date("create_time") == config.run_time.date()
        )
        original_snapshots = todays_snapshots.withColumns(
            {
                "_stored": F.col("warning_type"),
                "warning_type": F.col(ARRIVAL_BATCH_COLUMN),
            }
        )
        labelled = label_snapshots(original_snapshots, self.warnings.read(), config)
        changed = materialize(
            labelled.where("warning_type IS DISTINCT FROM _stored").drop("_stored")
        )
        if not changed.isEmpty():
            self.snapshots.upsert(changed, ["id"])


def _flag_due_timers(
    timers: DataFrame, new_snapshots: DataFrame, rules: DataFrame, config: MonitorConfig
) -> DataFrame:
    """Return a timer for each table that has or had a rule, with its current ``basis`` hash and an ``is_due`` flag."""
    thresholds_json = F.to_json(F.struct("today_less_value", "today_more_value"))
    config_hash = F.xxhash64(
        thresholds_json, F.lit(repr(replace(config, run_time=datetime.min)))
    )
    current_hashes = (
        aggregate_rules_by_table(rules)
        .where("distinct_rules = 1")
        .select(*TABLE, config_hash.alias("basis"))
    )
    run_time = timestamp_ntz_literal(config.run_time)
    is_unchanged = (
        (F.col("basis") == F.col("old_basis"))
        & F.col("has_news").isNull()
        & (F.col("judged_at") <= run_time)
    )
    return (
        current_hashes.join(
            timers.withColumnRenamed("basis", "old_basis"), TABLE, "full"
        )
        .join(
            new_snapshots.select(*TABLE).distinct().withColumn("has_news", F.lit(True)),
            TABLE,
            "left",
        )
        .select(
            *_TIMER_COLUMN_TYPES,
            (
                ~is_unchanged.eqNullSafe(True)
                | (F.col("due_at") <= run_time).eqNullSafe(True)
            ).alias("is_due"),
        )
    )


def _reschedule_timers(
    due_timers: DataFrame, history: DataFrame, config: MonitorConfig
) -> DataFrame:
    """Return new timers for the tables just evaluated. ``due_at`` is null for tables without snapshots."""
    snapshot_date = to_calendar_date("create_time")
    expiry_time = F.min("create_time") + F.lit(config.lookback)
    next_snapshot_day = F.min(
        F.when(snapshot_date > config.run_time.date(), snapshot_date)
    ).cast("timestamp_ntz")
    due_times = history.groupBy(*TABLE).agg(
        F.least(expiry_time, next_snapshot_day).alias("due_at")
    )
    evaluated_tables = due_timers.where("basis IS NOT NULL").select(
        *TABLE, "basis", timestamp_ntz_literal(config.run_time).alias("judged_at")
    )
    return evaluated_tables.join(due_times, TABLE, "left")
