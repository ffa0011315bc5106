SELECT s.* REPLACE (coalesce(a.label, s.warning_type) AS warning_type)
FROM row_snapshots s
LEFT JOIN {{labelled_alerts}} a ON a.table_name = s.table_name AND s.create_time::DATE = DATE '2024-01-30'
