"""Exam and training activity reports based on the event dates of non-deleted records."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import (
    to_calendar_date,
    explode_date_range,
    get_window_start_date,
    timestamp_ntz_literal,
)
from tallyhouse.operators.joins import skew_join
from tallyhouse.plans.staff.records import (
    ACTIVITY_KINDS,
    filter_valid_records,
    filter_by_kind,
)

WEEK_DAYS = 7


def compute_daily_activity(records: DataFrame, end_date: date) -> DataFrame:
    """Count members, examinees, trainees and rolling 7-day active staff per company and day of the past week.

    Each person's active days are encoded as bitmasks indexed by days before ``end_date``. This gives one
    row per person regardless of record count and turns every distinct count into a sum.
    """
    days_ago = F.datediff(F.lit(end_date), to_calendar_date("recorded_at"))
    activity_masks = (
        filter_valid_records(records, *ACTIVITY_KINDS)
        .withColumn("days_ago", days_ago)
        .where(F.col("days_ago").between(0, 2 * (WEEK_DAYS - 1)))
        .groupBy("person_id")
        .agg(
            F.expr(
                "bit_or(if(record_kind = 'exam', shiftleft(1, days_ago), 0)) AS exam_days"
            ),
            F.expr(
                "bit_or(if(record_kind = 'training', shiftleft(1, days_ago), 0)) AS training_days"
            ),
        )
    )
    members = (
        filter_valid_records(records, "company_member")
        .select("corp_code", "person_id")
        .dropna()
        .distinct()
    )
    week_mask = 2**WEEK_DAYS - 1

    def count_active(bitmask_expr: str, window_mask: int) -> str:
        return f"count_if((shiftright({bitmask_expr}, days_ago) & {window_mask}) != 0)"

    return (
        skew_join(members, activity_masks, ["person_id"], "left")
        .withColumn("activity_day", explode_date_range(end_date, WEEK_DAYS))
        .withColumn("days_ago", F.datediff(F.lit(end_date), "activity_day"))
        .groupBy("corp_code", "activity_day")
        .agg(
            F.expr("count(*) AS members"),
            F.expr(f"{count_active('exam_days', 1)} AS examinees"),
            F.expr(f"{count_active('training_days', 1)} AS trainees"),
            F.expr(
                f"{count_active('exam_days', 1)} + {count_active('training_days', 1)} AS activation"
            ),
            F.expr(
                f"{count_active('exam_days | training_days', week_mask)} AS active_week"
            ),
        )
    )


def find_untrained_staff(
    records: DataFrame, run_time: datetime, valid_for: timedelta = timedelta(days=14)
) -> DataFrame:
    """Find staff on non-deleted projects who never trained or last trained at least ``valid_for`` ago."""
    kind = F.col("record_kind")
    recorded_at = F.col("recorded_at")
    is_past_training = (kind == "training") & (
        recorded_at <= timestamp_ntz_literal(run_time)
    )
    last_training = F.col("last_training")
    overdue_staff = (
        filter_valid_records(records, "person", *ACTIVITY_KINDS)
        .groupBy("person_id")
        .agg(
            F.max(F.when(is_past_training, recorded_at)).alias("last_training"),
            F.bool_or(kind == "exam").alias("has_exam"),
            F.bool_or(kind == "person").alias("is_known"),
        )
        .where(
            F.col("is_known")
            & (
                last_training.isNull()
                | (last_training <= timestamp_ntz_literal(run_time - valid_for))
            )
        )
        .drop("is_known")
    )
    projects = (
        filter_by_kind(records, "project")
        .where("is_deleted = 0")
        .select("prj_code")
        .distinct()
    )
    memberships = (
        filter_valid_records(records, "project_member")
        .select("prj_code", "person_id")
        .distinct()
    )
    return skew_join(
        skew_join(memberships, projects, ["prj_code"], "left_semi"),
        overdue_staff,
        ["person_id"],
    )


def estimate_active_staff(
    records: DataFrame, end_date: date, hll_precision: int = 14
) -> DataFrame:
    """Estimate distinct staff with an exam or training in the past week and month to date, at three grains.

    Each group uses a HyperLogLog sketch of at most ``2 ** hll_precision`` bytes. The standard error is
    0.8% at the default precision, and counts for small groups are nearly exact.
    """
    period_starts = {
        "week": get_window_start_date(end_date, WEEK_DAYS),
        "month": end_date.replace(day=1),
    }
    active_staff = (
        filter_valid_records(records, *ACTIVITY_KINDS)
        .where(
            to_calendar_date("recorded_at").between(
                min(period_starts.values()), end_date
            )
        )
        .groupBy("person_id")
        .agg(F.max(to_calendar_date("recorded_at")).alias("last_active"))
    )
    memberships = (
        filter_valid_records(records, "company_member", "project_member")
        .selectExpr(
            "person_id",
            "if(record_kind = 'company_member', 'company', 'project') AS grain",
            "if(record_kind = 'company_member', corp_code, prj_code) AS code",
        )
        .where("code IS NOT NULL")
    )
    periods = [
        F.when(F.col("last_active") >= start, name)
        for name, start in period_starts.items()
    ]
    return (
        skew_join(memberships, active_staff, ["person_id"])
        .unionByName(
            active_staff.withColumn("grain", F.lit("total")), allowMissingColumns=True
        )
        .withColumn("period", F.explode(F.array(*periods)))
        .where("period IS NOT NULL")
        .groupBy("grain", "code", "period")
        .agg(
            F.hll_sketch_estimate(
                F.hll_sketch_agg(F.xxhash64("person_id"), hll_precision)
            ).alias("active_persons")
        )
    )
