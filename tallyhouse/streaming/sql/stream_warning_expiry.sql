-- A warning stays while the table has two different counts within eight days of the clock.
WITH lapsed AS (
    SELECT table_name, clock
    FROM (
        SELECT *, unnest(['2024-01-31 12:00', '2024-02-03 12:00', '2024-02-05 12:00']::TIMESTAMP[]) AS clock
        FROM {{usable_snapshots}}
    )
    GROUP BY table_name, clock
    HAVING count(DISTINCT row_count) FILTER (WHERE create_time > clock - INTERVAL 8 DAY) < 2
)
SELECT table_name, id, create_time, min(clock) AS expired_at
FROM {{row_count_alerts}} LEFT JOIN lapsed USING (table_name)
GROUP BY table_name, id, create_time
