SELECT id, table_name, create_time, row_count,
       (dense_rank() OVER (PARTITION BY table_name ORDER BY row_count DESC))::INT AS size_rank,
       min(row_count) OVER (PARTITION BY table_name ORDER BY create_time) AS lowest_so_far,
       lag(row_count) OVER (PARTITION BY table_name ORDER BY create_time, id) AS previous_count,
       100 * (row_count - previous_count)::DOUBLE / nullif(previous_count, 0) AS change_percent
FROM {{usable_snapshots}}
