"""Extraction and profiling of certificate fields, which vary from row to row."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.records import field_value

# Maps each certificate table column to its field name on the notice board. None passes an input column through.
DEFAULT_COLUMNS = {
    "id": None,
    "receipt_no": "收件编号",
    "certificate_no": "证书编号",
    "project_name": "项目名称",
    "building_name": "单体名称",
    "builder": "建设单位(个人)",
    "issued_on": "核发日期",
    "site": "建设位置",
    "scale_text": None,
    "attachments": "附图及附件名称",
    "sert_id": "sert_id",
}


def conform_to_schema(
    certificates: DataFrame,
    column_mapping: Mapping[str, str | None] = DEFAULT_COLUMNS,
    default: str | None = "",
) -> DataFrame:
    """Project each certificate onto a fixed schema. Missing fields get ``default``; unmapped fields are dropped."""
    return certificates.select(
        *(
            (
                F.col(column)
                if field_name is None
                else field_value("entries", field_name, default).alias(column)
            )
            for column, field_name in column_mapping.items()
        )
    )


def field_counts(
    certificates: DataFrame, column_mapping: Mapping[str, str | None] = DEFAULT_COLUMNS
) -> DataFrame:
    """Report how often each field name occurs and whether it is loaded, to detect new and misspelled names."""
    occurrences = (
        certificates.selectExpr(
            "fetched_at", "entries.field_name AS names", "posexplode(entries)"
        )
        .where("col.field_name IS NOT NULL")
        .selectExpr(
            "fetched_at",
            "col.*",
            "array_position(names, col.field_name) = pos + 1 AS is_first_in_row",
        )
    )
    return occurrences.groupBy("field_name").agg(
        F.expr("count(*) AS mentions"),
        F.expr("count_if(is_first_in_row) AS records"),
        F.expr("count_if(field_value IS NULL OR field_value = '') AS blank_values"),
        F.expr("count(DISTINCT field_value) AS distinct_values"),
        F.expr("min(fetched_at) AS first_seen"),
        F.expr("max(fetched_at) AS last_seen"),
        F.col("field_name")
        .isin([name for name in column_mapping.values() if name is not None])
        .alias("loaded"),
    )
