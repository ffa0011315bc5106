SELECT function_name, time_bucket(INTERVAL 3 HOUR, begin_time) AS window_start, count(*) AS runs,
       count(*) FILTER (sql_status = '失败') AS failures, max(id) FILTER (sql_status = '失败') AS last_failure_id,
       2 * failures >= runs AS alarm
FROM exec_log
WHERE function_name IS NOT NULL AND begin_time IS NOT NULL AND sql_status IN ('成功', '失败')
GROUP BY function_name, window_start
HAVING failures > 0
