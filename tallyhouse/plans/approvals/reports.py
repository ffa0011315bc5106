"""Reports on approval progress, status transitions, backlog and workload."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.times import (
    to_calendar_date,
    get_window_start_date,
    seconds_between,
)
from tallyhouse.operators.grains import Grains, aggregate_by_grains
from tallyhouse.operators.ordered import previous_row, scan
from tallyhouse.operators.series import with_median
from tallyhouse.plans.approvals.status import DECISIONS, get_item_departments
from tallyhouse.scratch import materialize

WORKLOAD_GRAINS = {
    "handler": ["office", "handler"],
    "office_month": ["office", "action_month"],
    "office": ["office"],
    "month": ["action_month"],
    "total": [],
}


def works_stage_progress(status_df: DataFrame) -> DataFrame:
    """Count approved, ended and pending items per works code and stage, from the status table."""
    return (
        status_df.where("works_code IS NOT NULL")
        .withColumn("is_pending", ~F.col("status").isin(DECISIONS).eqNullSafe(True))
        .groupBy("works_code", "standard_stage_no")
        .agg(
            F.expr("count(*) AS item_count"),
            F.expr("count_if(status = 'approved') AS approved"),
            F.expr("count_if(NOT is_pending AND status != 'approved') AS ended"),
            F.expr("count_if(is_pending) AS pending"),
            F.expr("count_if(is_pending AND is_milestone = '1') AS pending_milestones"),
            F.expr("max(handled_at) AS last_action"),
        )
        .withColumn("complete", F.expr("pending = 0 AND approved > 0"))
    )


def approval_transitions(history: DataFrame) -> DataFrame:
    """Return the count and the mean and median duration in hours of each status transition, per office."""
    actions = materialize(
        history.select("item_id", "handled_at", "serial_no", "status", "office")
        .dropna(subset=["item_id", "handled_at", "status"])
        .distinct()
    )
    lagged_df = scan(
        actions,
        ["item_id"],
        ["handled_at", "serial_no"],
        {"before": previous_row("status", "handled_at")},
    )
    transition_keys = ["office", "from_status", "to_status"]
    durations = materialize(
        lagged_df.where("before IS NOT NULL")
        .groupBy(
            "office",
            F.col("before.status").alias("from_status"),
            F.col("status").alias("to_status"),
            seconds_between(F.col("before.handled_at"), F.col("handled_at"))
            .cast("double")
            .alias("seconds"),
        )
        .agg(F.expr("count(*) AS times"))
    )
    return (
        with_median(
            durations, transition_keys, "seconds", "median_seconds", weight="times"
        )
        .groupBy(*transition_keys)
        .agg(
            F.expr("sum(times) AS transitions"),
            F.expr("sum(seconds * times) / sum(times) / 3600 AS mean_hours"),
            F.expr("max(median_seconds) / 3600 AS median_hours"),
        )
    )


def daily_backlog(
    items: DataFrame, history: DataFrame, end_date: date, days: int = 30
) -> DataFrame:
    """Count each department's open items at the end of each of the last ``days`` days."""
    # Earlier dates are clamped to the first day, so the window sorts at most ``days`` rows per item.
    end_of_day_states = (
        history.where(
            F.col("item_id").isNotNull()
            & F.col("status").isNotNull()
            & (to_calendar_date("handled_at") <= end_date)
        )
        .groupBy(
            "item_id",
            F.greatest(
                to_calendar_date("handled_at"),
                F.lit(get_window_start_date(end_date, days)),
            ).alias("since"),
        )
        .agg(F.expr("max_by(status, struct(handled_at, serial_no)) AS state"))
    )
    next_change = F.lead("since").over(Window.partitionBy("item_id").orderBy("since"))
    return (
        end_of_day_states.withColumn(
            "until", F.coalesce(next_change - 1, F.lit(end_date))
        )
        .where(~F.col("state").isin(DECISIONS))
        .join(get_item_departments(items), "item_id")
        .withColumn("backlog_day", F.expr("explode(sequence(since, until))"))
        .groupBy("department", "backlog_day")
        .agg(
            F.expr("count(*) AS open_items"),
            F.expr("count_if(state = 'paused') AS paused_items"),
        )
    )


def workload(history: DataFrame, grains: Grains = WORKLOAD_GRAINS) -> DataFrame:
    """Count actions, distinct items and distinct handlers for every group at each of the ``grains``.

    A grain may group by any history column, as well as ``action_day`` and ``action_month`` (the first day of the
    month). Duplicate actions are counted once.
    """
    action_date = to_calendar_date("handled_at")
    actions = history.withColumns(
        {"action_day": action_date, "action_month": F.trunc(action_date, "month")}
    )
    required_cols = dict.fromkeys(
        [
            "serial_no",
            "item_id",
            "handler",
            *(name for names in grains.values() for name in names),
        ]
    )
    measures = {
        "action_count": F.count("*"),
        "item_count": F.count_distinct("item_id"),
        "handler_count": F.count_distinct("handler"),
    }
    return aggregate_by_grains(
        actions.select(*required_cols).distinct(), grains, measures
    )
