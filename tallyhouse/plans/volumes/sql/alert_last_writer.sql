SELECT a.table_name, a.label, a.create_time, l.id AS log_id, l.function_name, l.work_id, l.begin_time,
       l.sql_status, l.sql_log
FROM {{labelled_alerts}} a
LEFT JOIN exec_log l
       ON lower(string_split(l.work_table, '.')[-1]) = lower(a.table_name) AND l.begin_time <= a.create_time
WHERE a.label IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY a.table_name ORDER BY l.begin_time DESC, l.id DESC) = 1
