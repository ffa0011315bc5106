WITH counted AS {{usable_snapshots}}, due AS (
    SELECT table_name, DATE '2024-01-24' + unnest(range(7))::INT AS missing_day
    FROM (SELECT DISTINCT table_name FROM row_rules WHERE table_name IS NOT NULL)
), gaps AS (
    SELECT *, (SELECT max(create_time) FROM counted c
               WHERE c.table_name = due.table_name AND create_time < missing_day) AS last_seen
    FROM due
    WHERE NOT EXISTS (SELECT 1 FROM counted c WHERE c.table_name = due.table_name AND create_time::DATE = missing_day)
)
SELECT *, (missing_day - last_seen::DATE)::INT AS days_silent FROM gaps
