WITH gaps AS (
    SELECT *, begin_time > lag(begin_time) OVER (PARTITION BY function_name ORDER BY begin_time, id)
                           + INTERVAL 30 MINUTE AS after_gap
    FROM exec_log
    WHERE function_name IS NOT NULL AND begin_time IS NOT NULL
)
SELECT function_name, min(begin_time) AS started_at, max(begin_time) AS last_step_at, count(*) AS step_rows,
       count(*) FILTER (sql_status = '失败') AS failures
FROM (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY function_name ORDER BY begin_time, id) AS run_no
    FROM gaps
)
GROUP BY function_name, run_no
