SELECT department, handled_at::DATE AS decision_day, count(*) FILTER (status = 'approved') AS approved,
       count(*) FILTER (status = 'refused') AS refused, count(*) FILTER (status = 'withdrawn') AS withdrawn
FROM (SELECT DISTINCT ON (serial_no) * FROM approval_history)
LEFT JOIN (SELECT item_id, min(department) AS department FROM approval_items GROUP BY item_id) USING (item_id)
WHERE handled_at IS NOT NULL AND status IN ('approved', 'refused', 'withdrawn')
GROUP BY ALL
