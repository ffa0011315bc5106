"""Row-count alerts for tables whose count is unchanged or has changed by at least a threshold."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import percent_change
from tallyhouse.functions.times import (
    to_calendar_date,
    get_window_start_date,
    timestamp_ntz_literal,
)
from tallyhouse.operators.joins import skew_join, update_from
from tallyhouse.operators.ranking import latest_per_key, top_per_key
from tallyhouse.operators.series import with_streaks
from tallyhouse.plans.volumes.snapshots import (
    SNAPSHOT_ORDER,
    TABLE,
    MonitorConfig,
    usable,
    filter_monitored_snapshots,
)

ALERT_METRICS = ["is_equal_value", "is_over_more", "is_over_less"]


def aggregate_rules_by_table(rules: DataFrame) -> DataFrame:
    """Return the rule count, distinct rule count and maximum thresholds for each table with rules."""
    rule_struct = "struct(today_less_value, today_more_value, is_equal_value)"
    return (
        rules.where("table_name IS NOT NULL")
        .groupBy("table_name")
        .agg(
            F.expr("count(*) AS rule_rows"),
            F.expr(f"count(DISTINCT {rule_struct}) AS distinct_rules"),
            F.expr("max(today_less_value) AS today_less_value"),
            F.expr("max(today_more_value) AS today_more_value"),
        )
    )


def find_conflicting_rules(rules: DataFrame) -> DataFrame:
    """Return the tables that are not monitored because their rules conflict."""
    return (
        aggregate_rules_by_table(rules)
        .where("distinct_rules > 1")
        .select("table_name", "distinct_rules")
    )


def stable_tables(snapshots: DataFrame, config: MonitorConfig) -> DataFrame:
    """Return monitored tables that are at their maximum row count in at least ``config.stable_share`` of snapshots."""
    count_frequencies = (
        filter_monitored_snapshots(snapshots, config)
        .groupBy("table_name", "row_count")
        .agg(F.expr("count(*) AS times"))
    )
    return (
        count_frequencies.groupBy("table_name")
        .agg(
            F.expr("sum(times) AS snapshots"),
            F.expr("max(row_count) AS max_count"),
            F.expr("max_by(times, row_count) AS at_max"),
        )
        .selectExpr(
            "*", "at_max / snapshots AS share", "at_max = snapshots AS constant"
        )
        .where(F.col("share") >= config.stable_share)
    )


def row_count_alerts(
    snapshots: DataFrame, rules: DataFrame, config: MonitorConfig
) -> DataFrame:
    """Compute alert metrics for each monitored table with one distinct rule and a count change in the lookback window.

    ``is_equal_value`` is the number of consecutive snapshots before the latest that have the same count.
    If there are none, ``is_over_more`` or ``is_over_less`` holds the latest percent change, provided it
    meets the rule's threshold. All three metrics are zero when nothing is triggered.

    Aggregation avoids sorting each table's snapshots: one pass finds the two most recent distinct
    counts, and a second counts the snapshots since the older of the two.
    """
    recent_snapshots = filter_monitored_snapshots(snapshots, config).selectExpr(
        "table_name",
        "row_count",
        "struct(create_time, id, table_id, row_count) AS snapshot",
    )
    latest_per_count = recent_snapshots.groupBy("table_name", "row_count").agg(
        F.expr("max(snapshot) AS last_seen")
    )
    latest_changes = (
        top_per_key(latest_per_count, TABLE, [F.desc("last_seen")], 2)
        .groupBy("table_name")
        .agg(
            F.expr("max(last_seen) AS newest"),
            F.expr("min(last_seen) AS before_stretch"),
        )
        .where("newest.id != before_stretch.id")
    )
    if config.stable_share < 1:
        latest_changes = latest_changes.join(
            stable_tables(snapshots, config), TABLE, "left_anti"
        )
    streaks = (
        skew_join(recent_snapshots, latest_changes, TABLE)
        .where("snapshot > before_stretch")
        .selectExpr(
            "table_name", "newest.*", "before_stretch.row_count AS earlier_count"
        )
        .groupBy(
            "table_name", "create_time", "id", "table_id", "row_count", "earlier_count"
        )
        .agg(F.expr("count(*) AS stretch_rows"))
    )
    return _add_alert_metrics(streaks, rules).select(
        "id", "table_id", "table_name", *ALERT_METRICS, "create_time", "row_count"
    )


def alert_label(config: MonitorConfig) -> Column:
    """Return the warning label for a ``row_count_alerts`` row, or null if none applies."""
    repeats = F.col("is_equal_value")
    return (
        F.when(F.col("is_over_less") > 0, "today_less")
        .when(F.col("is_over_more") > 0, "today_more")
        .when(repeats > config.tolerated_repeats, F.format_string("equal_%d", repeats))
    )


def label_alerts(alerts: DataFrame, config: MonitorConfig) -> DataFrame:
    """Add a ``label`` column and keep only the alerts that trigger a warning."""
    return alerts.withColumn("label", alert_label(config)).where("label IS NOT NULL")


def label_snapshots(
    snapshots: DataFrame, alerts: DataFrame, config: MonitorConfig
) -> DataFrame:
    """Return all snapshots, with each table's warning label applied to its snapshots from the run date."""
    labels = label_alerts(alerts, config).select("table_name", "label")
    is_today = to_calendar_date("create_time") == config.run_time.date()
    return update_from(
        snapshots, labels, TABLE, {"warning_type": F.col("label")}, where=is_today
    )


def backtest_alerts(
    snapshots: DataFrame, rules: DataFrame, config: MonitorConfig, days: int
) -> DataFrame:
    """Return the warnings the rules would have raised at the run's time of day on each of the last ``days`` days.

    A run's result depends only on the latest snapshot visible to it and the streak of equal counts
    ending at that snapshot, so the history is scanned once instead of once per day.
    """
    if config.stable_share < 1:
        raise ValueError("a backtest mutes only the tables whose count is constant")
    first_run_time = datetime.combine(
        get_window_start_date(config.run_time.date(), days), config.run_time.time()
    )
    create_time = F.col("create_time")
    history = usable(snapshots).where(
        ~config.is_excluded
        & (create_time > timestamp_ntz_literal(first_run_time - config.lookback))
        & (create_time <= timestamp_ntz_literal(config.run_time))
    )
    streaks = with_streaks(history, TABLE, SNAPSHOT_ORDER, "row_count")

    def get_first_visible_run_date(timestamp: Column) -> Column:
        since_midnight = config.run_time - datetime.combine(
            config.run_time.date(), datetime.min.time()
        )
        return F.date_add(
            (timestamp - F.lit(since_midnight + timedelta.resolution)).cast("date"), 1
        )

    # Reduce to one row per table and day, so window partition size is bounded by the backtest length.
    daily_snapshots = latest_per_key(
        streaks.select(
            *TABLE, *SNAPSHOT_ORDER, "row_count", "stretch_rows", "before_stretch"
        ).withColumn("first_run", get_first_visible_run_date(create_time)),
        [*TABLE, "first_run"],
        SNAPSHOT_ORDER,
    )
    superseded_date = F.lead("first_run").over(
        Window.partitionBy(*TABLE).orderBy("first_run")
    )
    change_expiry_date = F.date_add(
        get_first_visible_run_date(F.col("before_stretch.create_time")),
        config.lookback.days,
    )
    runs = (
        daily_snapshots.withColumns(
            {
                "from_date": F.greatest("first_run", F.lit(first_run_time.date())),
                "to_date": F.least(
                    F.least(superseded_date, change_expiry_date) - 1,
                    F.lit(config.run_time.date()),
                ),
                "earlier_count": F.col("before_stretch.row_count"),
            }
        )
        .where("earlier_count IS NOT NULL AND from_date <= to_date")
        .withColumn("run_date", F.expr("explode(sequence(from_date, to_date))"))
    )
    return label_alerts(_add_alert_metrics(runs, rules), config).select(
        "run_date", "table_name", "id", *ALERT_METRICS, "label"
    )


def _add_alert_metrics(streaks: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the three alert metrics for a streak of ``stretch_rows`` equal counts following ``earlier_count``."""
    thresholds = aggregate_rules_by_table(rules).where("distinct_rules = 1")
    change_from_zero = F.lit(float("inf"))
    change_percent = F.coalesce(
        percent_change(F.col("row_count"), F.col("earlier_count")), change_from_zero
    )

    def apply_threshold(percent_expr: str, threshold_col: str) -> Column:
        # Spark orders NaN above every number, so a NaN threshold never triggers, just like a null one.
        return F.expr(
            f"if(stretch_rows = 1 AND {percent_expr} > 0 AND {percent_expr} >= {threshold_col}, {percent_expr}, 0D)"
        )

    return skew_join(
        streaks.withColumn("change", change_percent), thresholds, TABLE
    ).withColumns(
        {
            "is_equal_value": F.expr("int(stretch_rows - 1)"),
            "is_over_more": apply_threshold("change", "today_more_value"),
            "is_over_less": apply_threshold("-change", "today_less_value"),
        }
    )
