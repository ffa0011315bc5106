WITH changes AS (
    SELECT table_name, change_percent, median(change_percent) OVER (PARTITION BY table_name) AS typical
    FROM {{snapshot_trends}}
    WHERE previous_count > 0
)
SELECT table_name, count(*) AS changes,
       greatest(1, 5 * median(abs(change_percent - typical)) - typical) AS today_less_value,
       greatest(1, typical + 5 * median(abs(change_percent - typical))) AS today_more_value
FROM changes
GROUP BY table_name, typical
HAVING count(*) >= 10
