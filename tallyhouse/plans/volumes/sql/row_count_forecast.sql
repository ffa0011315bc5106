WITH points AS (
    SELECT table_name, (create_time::DATE - DATE '2024-01-30')::HUGEINT AS x, row_count::HUGEINT AS y
    FROM {{usable_snapshots}}
    WHERE create_time <= TIMESTAMP '2024-01-30 12:00:00'
    QUALIFY row_number() OVER (PARTITION BY table_name, create_time::DATE ORDER BY create_time DESC, id DESC) = 1
)
SELECT table_name, count(*)::INT AS days,
       (count(*) * sum(x * y) - sum(x) * sum(y)) / (count(*) * sum(x * x) - sum(x) * sum(x)) AS rows_per_day,
       avg(y) + rows_per_day * (7 - avg(x)) AS forecast
FROM points
GROUP BY table_name
HAVING count(*) >= 5
