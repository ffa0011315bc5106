SELECT s.id AS snapshot_id, s.table_name, s.row_count, l.id AS log_id, l.function_name, l.tab_counts,
       s.row_count - l.tab_counts AS difference
FROM row_snapshots s
JOIN exec_log l
  ON lower(string_split(l.work_table, '.')[-1]) = lower(s.table_name)
 AND l.end_time BETWEEN s.create_time - INTERVAL 24 HOUR AND s.create_time
WHERE s.row_count >= 0 AND l.sql_status = '成功' AND l.tab_counts >= 0
QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY l.end_time DESC, l.id DESC) = 1
