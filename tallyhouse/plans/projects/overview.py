"""Summary metrics with one row per registered project."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.binding import once
from tallyhouse.operators.joins import skew_join
from tallyhouse.plans.certificates.fields import conform_to_schema
from tallyhouse.plans.certificates.scale import building_scale
from tallyhouse.plans.staff.records import filter_valid_records


def project_overview(
    registry: DataFrame,
    permits: DataFrame,
    items: DataFrame,
    staff: DataFrame,
    certificates: DataFrame,
) -> DataFrame:
    """Summarize each project's works, repaired ``permits``, approval items, staff and largest certified floor area.

    Each source is aggregated to one row per project before joining to avoid fan-out. Soft-deleted staff
    records are excluded.
    """
    works = (
        registry.where("project_code IS NOT NULL")
        .select("project_code", "works_code")
        .distinct()
    )
    with_permit_number = registry.where("planning_permit != ''")
    permit_numbers = with_permit_number.selectExpr(
        "project_code", "planning_permit AS certificate_no"
    ).distinct()
    scale_texts = conform_to_schema(certificates).select(
        "scale_text", once(F.col("certificate_no")).alias("certificate_no")
    )
    floor_areas = (
        building_scale(scale_texts, keep=["certificate_no"])
        .groupBy("certificate_no")
        .agg(F.expr("max(floor_area) AS floor_area"))
    )
    metric_dfs = [
        works.groupBy("project_code").agg(F.expr("count(works_code) AS works_count")),
        permits.groupBy(
            F.coalesce("prj_code_auto", "prj_code_force").alias("project_code")
        ).agg(
            F.expr("count(*) AS permit_count"),
            F.expr("sum(contract_price) AS contract_total"),
        ),
        skew_join(
            items.select("works_code", "item_id").distinct(), works, ["works_code"]
        )
        .groupBy("project_code")
        .agg(F.expr("count(DISTINCT item_id) AS item_count")),
        filter_valid_records(staff, "project_member")
        .groupBy(F.col("prj_code").alias("project_code"))
        .agg(F.expr("count(DISTINCT person_id) AS staff_count")),
        skew_join(permit_numbers, floor_areas, ["certificate_no"])
        .groupBy("project_code")
        .agg(F.expr("max(floor_area) AS largest_floor_area")),
    ]
    zero_fill_columns = [
        "works_count",
        "permit_count",
        "contract_total",
        "item_count",
        "staff_count",
    ]
    return reduce(
        lambda acc, df: acc.join(df, "project_code", "left"), metric_dfs
    ).selectExpr(
        "project_code",
        *(f"coalesce({name}, 0) AS {name}" for name in zero_fill_columns),
        "largest_floor_area",
    )
