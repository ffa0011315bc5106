"""Declared schemas of the input tables. Timestamps have no time zone."""

ROW_SNAPSHOTS = """
    id bigint, table_id bigint, table_name string, row_count bigint, create_time timestamp_ntz,
    table_comments string, warning_type string
"""

ROW_RULES = "table_name string, today_less_value double, today_more_value double, is_equal_value int"

EXEC_LOG = """
    id bigint, function_name string, work_id string, work_step string, work_table string,
    tab_counts bigint, begin_time timestamp_ntz, end_time timestamp_ntz, fun_time double,
    sql_code string, sql_status string, sql_log string, remark string
"""

APPROVAL_ITEMS = """
    item_id string, works_code string, department string,
    flow_code string, flow_version string, step_code string, step_version string
"""

APPROVAL_HISTORY = """
    serial_no bigint, item_id string, status string, status_name string, office string,
    handler string, handled_at timestamp_ntz, opinion string
"""

FLOW_DEFS = """
    def_kind string, flow_code string, flow_version string, stage_no string, stage_name string,
    standard_stage_no string, milestone_type string, step_code string, step_version string,
    step_name string, standard_step_code string, is_milestone string
"""

PERMITS = """
    builders_license string, prj_code_auto string, sub_prj_code_auto string, prj_code_force string,
    sub_prj_code_force string, prj_name string, sub_prj_name string, construction_address string,
    prj_land_planning_permit string, date_of_issue date, contract_price decimal(18,2)
"""

PERMIT_SOURCES = """
    source_name string, licence string, prj_code string, works_code string, works_name string,
    address string, date_of_issue date, contract_price decimal(18,2)
"""

PROJECT_REGISTRY = """
    project_code string, project_name string, works_code string, works_name string, address string,
    planning_permit string
"""

STAFF_RECORDS = """
    record_kind string, person_id string, corp_code string, prj_code string, is_deleted int,
    recorded_at timestamp_ntz
"""

PERMIT_FILES = "filename string, modified_at timestamp_ntz, content binary"

CERTIFICATES = """
    id bigint, fetched_at timestamp_ntz, scale_text string,
    entries array<struct<field_name: string, field_value: string>>
"""

TABLE_COLUMNS = "table_name string, column_names array<string>"

SCHEMAS_BY_TABLE = {
    "row_snapshots": ROW_SNAPSHOTS,
    "row_rules": ROW_RULES,
    "exec_log": EXEC_LOG,
    "approval_items": APPROVAL_ITEMS,
    "approval_history": APPROVAL_HISTORY,
    "flow_defs": FLOW_DEFS,
    "permits": PERMITS,
    "permit_sources": PERMIT_SOURCES,
    "project_registry": PROJECT_REGISTRY,
    "staff_records": STAFF_RECORDS,
    "permit_files": PERMIT_FILES,
    "permit_pdfs": PERMIT_FILES,
    "certificates": CERTIFICATES,
    "table_columns": TABLE_COLUMNS,
}
