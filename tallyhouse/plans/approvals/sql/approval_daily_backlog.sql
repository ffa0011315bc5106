WITH states AS (
    SELECT item_id, backlog_day, last(status ORDER BY handled_at, serial_no) AS state
    FROM (SELECT DATE '2024-01-01' + unnest(range(30))::INT AS backlog_day)
    JOIN approval_history ON handled_at < backlog_day + 1 AND status IS NOT NULL
    GROUP BY item_id, backlog_day
)
SELECT department, backlog_day, count(*) AS open_items, count(*) FILTER (state = 'paused') AS paused_items
FROM states
JOIN (SELECT item_id, min(department) AS department FROM approval_items GROUP BY item_id) USING (item_id)
WHERE department IS NOT NULL AND state NOT IN ('approved', 'refused', 'withdrawn')
GROUP BY ALL
