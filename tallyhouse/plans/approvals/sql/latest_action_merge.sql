SELECT item_id, serial_no, status, status_name, office, handler, handled_at, opinion
FROM approval_history
WHERE item_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY handled_at DESC NULLS FIRST, serial_no DESC) = 1
