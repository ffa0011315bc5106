SELECT office, from_status, to_status, count(*) AS transitions, avg(took) AS mean_hours, median(took) AS median_hours
FROM (
    SELECT office, lag(status) OVER item AS from_status, status AS to_status,
           (epoch_us(handled_at) - epoch_us(lag(handled_at) OVER item)) / 3600e6 AS took
    FROM (SELECT DISTINCT ON (serial_no) * FROM approval_history)
    WHERE item_id IS NOT NULL AND status IS NOT NULL AND handled_at IS NOT NULL
    WINDOW item AS (PARTITION BY item_id ORDER BY handled_at, serial_no)
)
WHERE from_status IS NOT NULL
GROUP BY ALL
