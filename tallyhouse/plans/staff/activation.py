"""Build the activation table, which compares exam and training participation with headcount at three grains."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import explode_date_range, timestamp_ntz_literal
from tallyhouse.operators.joins import many_to_many_join, skew_join
from tallyhouse.plans.staff.records import ACTIVITY_KINDS, filter_by_kind
from tallyhouse.scratch import materialize

# Period length, period name and load account expected by downstream consumers of the activation table.
PERIOD_DAYS = 7
PERIOD_NAME = "seven_days"
DEFAULT_ACTOR = "sjzt"

_NOT_DELETED = "is_deleted <=> 0"


def activation_counts(records: DataFrame) -> DataFrame:
    """Compute ``input_users`` and ``user_activation`` at the ``project``, ``company`` and ``total`` grains.

    A person is enrolled in a group if they have linked person, work information, company membership,
    project membership and project records, including soft-deleted ones. Activation is the number of
    enrolled people with any exam record, plus the number with a training record whose enrolment and exam
    records are not deleted. At the ``total`` grain, ``input_users`` counts everyone with non-deleted
    person and work information records, regardless of enrolment.

    Each record kind is aggregated to per-person flags before joining. Each row then represents one person
    in one group, so plain counts equal distinct counts and shared accounts cause no join fan-out.
    """
    known_projects = (
        filter_by_kind(records, "project")
        .groupBy("prj_code")
        .agg(F.expr(f"bool_or({_NOT_DELETED}) AS is_open"))
    )
    projects = (
        skew_join(
            filter_by_kind(records, "project_member").dropna(subset="person_id"),
            known_projects,
            ["prj_code"],
        )
        .groupBy("person_id", "prj_code")
        .agg(F.expr(f"bool_or({_NOT_DELETED} AND is_open) AS live_project"))
    )
    companies = (
        filter_by_kind(records, "company_member")
        .dropna(subset="person_id")
        .groupBy("person_id", "corp_code")
        .agg(F.expr(f"bool_or({_NOT_DELETED}) AS live_company"))
    )
    people = materialize(_aggregate_by_person(records, companies, projects))
    company_staff = skew_join(
        companies, people.where("is_enrolled").drop("live_company"), ["person_id"]
    )
    (max_groups,) = people.agg(F.expr("coalesce(max(groups), 0)")).first()
    project_staff = many_to_many_join(
        company_staff.drop("live_project"), projects, ["person_id"], max_groups
    )

    activation = F.expr(
        "count_if(is_enrolled AND sat_exam) + count_if(trained AND is_live AND live_company AND live_project)"
    ).alias("user_activation")
    headcount = F.expr("count(*) AS input_users")
    per_project = project_staff.groupBy("corp_code", "prj_code").agg(
        F.lit("project").alias("grain"), headcount, activation
    )
    per_company = company_staff.groupBy("corp_code").agg(
        F.lit("company").alias("grain"), headcount, activation
    )
    total = people.agg(
        F.lit("total").alias("grain"),
        F.expr("count_if(is_live) AS input_users"),
        activation,
    )
    return per_project.unionByName(per_company, allowMissingColumns=True).unionByName(
        total, allowMissingColumns=True
    )


def build_activation_rows(
    records: DataFrame, run_time: datetime, actor: str = DEFAULT_ACTOR
) -> DataFrame:
    """Repeat the current counts for each day of the period, timestamped at midnight, and add audit columns."""
    return (
        activation_counts(records)
        .withColumn("day", explode_date_range(run_time.date(), PERIOD_DAYS))
        .select(
            "grain",
            F.lit(PERIOD_NAME).alias("temporal_classification"),
            "corp_code",
            "prj_code",
            "input_users",
            "user_activation",
            F.col("day").cast("timestamp_ntz").alias("stat_time"),
        )
        .withColumns(build_audit_columns(actor, run_time))
    )


def build_audit_columns(actor: str, run_time: datetime) -> dict[str, Column]:
    """Return the audit columns for a newly inserted row."""
    return {
        "id": F.expr("uuid()"),
        "creator_id": F.lit(actor),
        "create_date": timestamp_ntz_literal(run_time),
        "modifier_id": F.lit(actor),
        "modify_time": timestamp_ntz_literal(run_time),
        "is_deleted": F.lit(0),
    }


def _aggregate_by_person(
    records: DataFrame, companies: DataFrame, projects: DataFrame
) -> DataFrame:
    """Aggregate to one row per person. ``live_company`` and ``live_project`` are null if no such membership exists."""

    def has_record(kind: str, condition: str = "true") -> str:
        return f"bool_or(record_kind <=> '{kind}' AND {condition})"

    group_count = "count(live_company) * count(live_project)"
    return (
        filter_by_kind(records, "person", "work_info", *ACTIVITY_KINDS)
        .dropna(subset="person_id")
        .unionByName(companies, allowMissingColumns=True)
        .unionByName(projects, allowMissingColumns=True)
        .groupBy("person_id")
        .agg(
            F.expr(
                f"{has_record('person')} AND {has_record('work_info')} AND {group_count} > 0 AS is_enrolled"
            ),
            F.expr(
                f"{has_record('person', _NOT_DELETED)} AND {has_record('work_info', _NOT_DELETED)} AS is_live"
            ),
            F.expr(f"{has_record('exam')} AS sat_exam"),
            F.expr(
                f"{has_record('exam', _NOT_DELETED)} AND {has_record('training')} AS trained"
            ),
            F.expr("bool_or(live_company) AS live_company"),
            F.expr("bool_or(live_project) AS live_project"),
            F.expr(f"{group_count} AS groups"),
        )
    )
