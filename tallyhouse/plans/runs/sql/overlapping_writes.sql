WITH runs AS (
    SELECT id, lower(work_table) AS table_name, function_name, begin_time, end_time
    FROM exec_log
    WHERE begin_time < end_time
)
SELECT a.id, a.table_name, a.function_name, a.begin_time, a.end_time, count(*) AS overlap_count
FROM runs a
JOIN runs b ON a.table_name = b.table_name AND a.id <> b.id AND a.begin_time < b.end_time AND b.begin_time < a.end_time
GROUP BY ALL
