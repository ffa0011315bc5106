SELECT function_name, work_id, count(*) AS runs, count(*) FILTER (sql_status = '失败') AS failures,
       failures / runs AS failure_share,
       max(begin_time) FILTER (sql_status = '成功') AS last_success,
       count(*) FILTER (NOT recovered) AS failing_streak,
       min(begin_time) FILTER (NOT recovered) AS failing_since
FROM (
    SELECT *, bool_or(sql_status = '成功')
              OVER (PARTITION BY function_name, work_id ORDER BY begin_time DESC, id DESC) AS recovered
    FROM exec_log
    WHERE begin_time IS NOT NULL AND sql_status IN ('成功', '失败')
)
GROUP BY function_name, work_id
