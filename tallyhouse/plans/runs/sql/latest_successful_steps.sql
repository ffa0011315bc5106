SELECT function_name, work_id, (row_number() OVER (PARTITION BY function_name ORDER BY id))::INT AS step_no,
       id, work_step, work_table, tab_counts, begin_time, end_time, fun_time, sql_code
FROM (
    SELECT * FROM exec_log
    WHERE sql_status = '成功'
    QUALIFY row_number() OVER (PARTITION BY function_name, work_id ORDER BY begin_time DESC NULLS LAST, id DESC) = 1
)
