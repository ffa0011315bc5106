SELECT id, function_name, work_id, begin_time, fun_time, median(fun_time) OVER recent AS baseline,
       fun_time / baseline AS slowdown
FROM exec_log
WHERE sql_status = '成功' AND function_name IS NOT NULL AND work_id IS NOT NULL AND begin_time IS NOT NULL
  AND isfinite(fun_time) AND fun_time > 0
WINDOW recent AS (
    PARTITION BY function_name, work_id ORDER BY begin_time, id ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER recent = 7 AND fun_time >= 2 * baseline
