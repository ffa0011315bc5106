SELECT CASE grouping(office, handler, action_month)
           WHEN 1 THEN 'handler' WHEN 2 THEN 'office_month' WHEN 3 THEN 'office' WHEN 6 THEN 'month' ELSE 'total'
       END AS grain,
       office, handler, action_month,
       count(*) AS action_count, count(DISTINCT item_id) AS item_count, count(DISTINCT handler) AS handler_count
FROM (
    SELECT DISTINCT serial_no, item_id, office, handler, date_trunc('month', handled_at)::DATE AS action_month
    FROM approval_history
)
GROUP BY GROUPING SETS ((office, handler), (office, action_month), (office), (action_month), ())
