"""Trends, forecasts and alert thresholds derived from each table's full row-count history."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import percent_change
from tallyhouse.functions.times import to_calendar_date, timestamp_ntz_literal
from tallyhouse.operators.ordered import (
    Scan,
    compute_per_key,
    previous_row,
    running_min,
)
from tallyhouse.operators.series import with_dense_rank, with_median, with_streaks
from tallyhouse.plans.volumes.snapshots import SNAPSHOT_ORDER, TABLE, usable


def compute_snapshot_trends(snapshots: DataFrame) -> DataFrame:
    """Compute each valid snapshot's size rank, running minimum and change from the previous snapshot, per table."""

    def add_trend_columns(counts: DataFrame, scan: Scan) -> DataFrame:
        counts = _with_changes(counts, scan)
        # Break timestamp ties by ascending row count, so each row's running minimum covers all tied rows.
        counts = scan(
            counts,
            TABLE,
            ["create_time", "row_count", "id"],
            {"lowest_so_far": running_min("row_count")},
        )
        return with_dense_rank(
            counts, TABLE, -F.col("row_count"), "id", "size_rank", scan
        )

    return compute_per_key(
        _select_valid_counts(snapshots), TABLE, add_trend_columns
    ).selectExpr(
        "id",
        "table_name",
        "create_time",
        "row_count",
        "int(size_rank) AS size_rank",
        "lowest_so_far",
        "previous_count",
        "change_percent",
    )


def find_unchanged_periods(snapshots: DataFrame, min_snapshots: int = 3) -> DataFrame:
    """Return periods in which a table's row count was unchanged for at least ``min_snapshots`` snapshots."""
    return (
        with_streaks(usable(snapshots), TABLE, SNAPSHOT_ORDER, "row_count")
        .groupBy("table_name", "stretch_no")
        .agg(
            F.expr("max(id) FILTER (WHERE stretch_rows = 1) AS first_id"),
            F.expr("max(row_count) AS row_count"),
            F.expr("min(create_time) AS started_at"),
            F.expr("max(create_time) AS ended_at"),
            F.expr("count(*) AS snapshots"),
            F.expr("bool_or(is_last) AS ongoing"),
        )
        .where(F.col("snapshots") >= min_snapshots)
        .drop("stretch_no")
    )


def forecast_row_counts(
    snapshots: DataFrame, run_time: datetime, days_ahead: int = 7, min_days: int = 5
) -> DataFrame:
    """Fit each table's daily growth by least squares and forecast its row count ``days_ahead`` days after the run.

    Only the last snapshot of each day is used, so days with more snapshots get no extra weight.
    """
    end_of_day_counts = (
        usable(snapshots)
        .where(F.col("create_time") <= timestamp_ntz_literal(run_time))
        .groupBy(
            "table_name",
            F.datediff(to_calendar_date("create_time"), F.lit(run_time.date())).alias(
                "day"
            ),
        )
        .agg(F.expr("max_by(row_count, struct(create_time, id)) AS size"))
    )
    slope = F.regr_slope("size", "day")
    return (
        end_of_day_counts.groupBy("table_name")
        .agg(
            F.expr("int(count(*)) AS days"),
            slope.alias("rows_per_day"),
            (F.regr_intercept("size", "day") + slope * days_ahead).alias("forecast"),
        )
        .where(F.col("days") >= min_days)
    )


def learn_alert_rules(
    snapshots: DataFrame,
    min_changes: int = 10,
    mad_multiplier: float = 5.0,
    min_threshold: float = 1.0,
) -> DataFrame:
    """Derive thresholds ``mad_multiplier`` median absolute deviations (MAD) above and below a table's median change.

    Medians are robust to outliers, so past incidents do not widen a table's thresholds.
    """

    def compute_deviations(counts: DataFrame, scan: Scan) -> DataFrame:
        changes = (
            _with_changes(counts, scan)
            .where("previous_count > 0")
            .select("table_name", "id", "change_percent")
        )
        changes = with_median(
            changes, TABLE, "change_percent", "typical", tiebreak=["id"], scan=scan
        )
        abs_deviations = changes.withColumn(
            "distance", F.expr("abs(change_percent - typical)")
        )
        return with_median(
            abs_deviations, TABLE, "distance", "spread", tiebreak=["id"], scan=scan
        )

    median_change = F.max("typical")
    margin = F.max("spread") * mad_multiplier
    return (
        compute_per_key(_select_valid_counts(snapshots), TABLE, compute_deviations)
        .groupBy("table_name")
        .agg(
            F.expr("count(*) AS changes"),
            F.greatest(margin - median_change, F.lit(min_threshold)).alias(
                "today_less_value"
            ),
            F.greatest(margin + median_change, F.lit(min_threshold)).alias(
                "today_more_value"
            ),
        )
        .where(F.col("changes") >= min_changes)
    )


def _select_valid_counts(snapshots: DataFrame) -> DataFrame:
    return usable(snapshots).select("id", "table_name", "create_time", "row_count")


def _with_changes(counts: DataFrame, scan: Scan) -> DataFrame:
    previous_count = F.col("before.row_count")
    return (
        scan(counts, TABLE, SNAPSHOT_ORDER, {"before": previous_row("row_count")})
        .withColumns(
            {
                "previous_count": previous_count,
                "change_percent": percent_change(F.col("row_count"), previous_count),
            }
        )
        .drop("before")
    )
