SELECT phase, count(id) AS row_total, count(DISTINCT table_name) AS table_total, min(create_time) AS first_time,
       ['id', 'table_id', 'table_name', 'row_count', 'create_time', 'table_comments', 'warning_type'] AS column_names
FROM (VALUES ('loaded'), ('replaced'), ('truncated')) phases(phase)
LEFT JOIN row_snapshots ON phase = 'loaded' OR phase = 'replaced' AND create_time > TIMESTAMP '2024-01-22 12:00:00'
GROUP BY phase
