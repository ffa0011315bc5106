"""Audits of the monitor's inputs and reconciliation of its row counts against the execution log."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import normalize_table_name
from tallyhouse.functions.times import (
    to_calendar_date,
    explode_date_range,
    get_window_start_date,
)
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.ranking import latest_per_key
from tallyhouse.operators.series import asof_join
from tallyhouse.plans.runs.log import is_successful
from tallyhouse.plans.volumes.alerts import label_alerts, aggregate_rules_by_table
from tallyhouse.plans.volumes.snapshots import TABLE, MonitorConfig, usable
from tallyhouse.scratch import materialize


def audit_rule_coverage(
    snapshots: DataFrame, rules: DataFrame, config: MonitorConfig
) -> DataFrame:
    """Return the rule coverage status of every table that has a snapshot or a rule."""
    snapshot_counts = (
        snapshots.where("table_name IS NOT NULL")
        .groupBy(*TABLE)
        .agg(F.expr("count(*) AS snapshots"))
    )
    count_cols = ["snapshots", "rule_rows", "distinct_rules"]
    is_missing_threshold = F.expr(
        "exists(array(today_less_value, today_more_value), x -> x IS NULL OR isnan(x))"
    )
    coverage_status = (
        F.when(F.col("snapshots") == 0, "unknown_table")
        .when(config.is_excluded, "excluded")
        .when(F.col("rule_rows") == 0, "no_rule")
        .when(F.col("distinct_rules") > 1, "conflicting")
        .when(is_missing_threshold, "incomplete")
        .otherwise("covered")
    )
    tables = snapshot_counts.join(
        aggregate_rules_by_table(rules), TABLE, "full"
    ).fillna(0, count_cols)
    return tables.select("table_name", *count_cols, coverage_status.alias("verdict"))


def find_missing_snapshot_days(
    snapshots: DataFrame, rules: DataFrame, end_date: date, days: int = 7
) -> DataFrame:
    """Return each day on which a table with a rule has no valid snapshot, with the previous snapshot's time."""
    # Group all earlier history into the day before the period, leaving at most days + 1 timestamps per table.
    day_before_period = get_window_start_date(end_date, days + 1)
    snapshot_times = (
        usable(snapshots)
        .where(to_calendar_date("create_time") <= end_date)
        .groupBy(
            "table_name",
            F.greatest(to_calendar_date("create_time"), F.lit(day_before_period)),
        )
        .agg(F.expr("max(create_time) AS last_of_day"))
        .groupBy("table_name")
        .agg(F.expr("collect_list(last_of_day) AS sightings"))
    )
    last_seen_expr = (
        "array_max(filter(sightings, seen -> CAST(seen AS date) <= missing_day))"
    )
    return (
        rules.select("table_name")
        .dropna()
        .distinct()
        .join(snapshot_times, TABLE, "left")
        .withColumn("missing_day", explode_date_range(end_date, days))
        .selectExpr("table_name", "missing_day", f"{last_seen_expr} AS last_seen")
        .withColumn(
            "days_silent", F.datediff("missing_day", to_calendar_date("last_seen"))
        )
        .where("days_silent IS DISTINCT FROM 0")
    )


def attribute_alerts_to_last_writer(
    alerts: DataFrame, exec_log: DataFrame, config: MonitorConfig
) -> DataFrame:
    """Join each warning to the last job step that started on its table at or before the triggering snapshot."""
    warnings = materialize(
        label_alerts(alerts, config).select("table_name", "label", "create_time")
    )
    runs = exec_log.select(
        normalize_table_name("work_table").alias("bare_name"),
        F.col("id").alias("log_id"),
        "function_name",
        "work_id",
        "begin_time",
        "sql_status",
        "sql_log",
    )
    snapshot_times = warnings.selectExpr(
        "lower(table_name) AS bare_name", "table_name", "create_time"
    )
    earlier_runs = skew_join(runs, snapshot_times, ["bare_name"]).where(
        "begin_time <= create_time"
    )
    latest_runs = latest_per_key(
        earlier_runs.drop("bare_name", "create_time"), TABLE, ["begin_time", "log_id"]
    )
    return warnings.join(latest_runs, TABLE, "left")


def reconcile_logged_counts(
    snapshots: DataFrame, exec_log: DataFrame, max_age: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Compare each snapshot with the row count logged by the table's last successful step within ``max_age``."""
    snapshot_counts = usable(snapshots).selectExpr(
        "lower(table_name) AS bare_name",
        "id AS snapshot_id",
        "table_name",
        "row_count",
        "create_time",
    )
    logged_counts = exec_log.where(is_successful() & (F.col("tab_counts") >= 0)).select(
        normalize_table_name("work_table").alias("bare_name"),
        F.col("id").alias("log_id"),
        "function_name",
        "tab_counts",
        "end_time",
    )
    return (
        asof_join(
            snapshot_counts,
            logged_counts,
            ["bare_name"],
            ("create_time", "snapshot_id"),
            ("end_time", "log_id"),
        )
        .where(F.col("create_time") - F.col("end_time") <= F.lit(max_age))
        .select(
            "snapshot_id",
            "table_name",
            "row_count",
            "log_id",
            "function_name",
            "tab_counts",
        )
        .withColumn("difference", F.expr("row_count - tab_counts"))
    )
