SELECT table_name, count(*) AS snapshots, max(row_count) AS max_count,
       count(*) FILTER (row_count = greatest_count) AS at_max,
       at_max / snapshots AS share, at_max = snapshots AS constant
FROM (
    SELECT *, max(row_count) OVER (PARTITION BY table_name) AS greatest_count
    FROM {{usable_snapshots}}
    WHERE create_time > TIMESTAMP '2024-01-22 12:00:00' AND NOT starts_with(table_name, 'dwd')
)
GROUP BY table_name
HAVING 10 * at_max >= 9 * snapshots
