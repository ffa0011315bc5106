SELECT table_name, today_less_value, today_more_value
FROM (SELECT DISTINCT * FROM row_rules)
QUALIFY count(*) OVER (PARTITION BY table_name) = 1
