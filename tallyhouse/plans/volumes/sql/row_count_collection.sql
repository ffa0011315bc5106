WITH counts (table_name, row_count) AS (
    SELECT 'row_snapshots', count(*) FROM row_snapshots
    UNION ALL SELECT 'row_rules', count(*) FROM row_rules
    UNION ALL SELECT 'exec_log', count(*) FROM exec_log
    UNION ALL SELECT 'approval_items', count(*) FROM approval_items
    UNION ALL SELECT 'approval_history', count(*) FROM approval_history
    UNION ALL SELECT 'flow_defs', count(*) FROM flow_defs
    UNION ALL SELECT 'permits', count(*) FROM permits
    UNION ALL SELECT 'permit_sources', count(*) FROM permit_sources
    UNION ALL SELECT 'project_registry', count(*) FROM project_registry
    UNION ALL SELECT 'staff_records', count(*) FROM staff_records
    UNION ALL SELECT 'permit_files', count(*) FROM permit_files
    UNION ALL SELECT 'certificates', count(*) FROM certificates
)
SELECT table_name, (SELECT coalesce(max(id), 0) FROM row_snapshots) + row_number() OVER (ORDER BY table_name) AS id,
    row_count, TIMESTAMP '2024-01-30 12:00:00' AS create_time,
    (SELECT count(*) FROM row_snapshots) + count(*) OVER () AS history_rows
FROM counts
