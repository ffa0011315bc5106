SELECT (row_number() OVER (ORDER BY fun_time DESC, function_name NULLS FIRST, work_id NULLS FIRST))::INT AS place,
       function_name, work_id, work_step, id, fun_time
FROM {{latest_successful_steps}}
WHERE isfinite(fun_time)
QUALIFY place <= 50
