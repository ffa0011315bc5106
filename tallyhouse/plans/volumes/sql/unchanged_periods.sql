SELECT table_name, first(id ORDER BY create_time, id) AS first_id, row_count,
       min(create_time) AS started_at, max(create_time) AS ended_at, count(*) AS snapshots,
       bool_or(next_id IS NULL) AS ongoing
FROM (
    SELECT *, lead(id) OVER (PARTITION BY table_name ORDER BY create_time, id) AS next_id,
           row_number() OVER (PARTITION BY table_name ORDER BY create_time, id)
           - row_number() OVER (PARTITION BY table_name, row_count ORDER BY create_time, id) AS island
    FROM {{usable_snapshots}}
)
GROUP BY table_name, row_count, island
HAVING count(*) >= 3
