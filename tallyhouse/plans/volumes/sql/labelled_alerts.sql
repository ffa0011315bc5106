SELECT *,
       CASE WHEN is_over_less > 0 THEN 'today_less'
            WHEN is_over_more > 0 THEN 'today_more'
            WHEN is_equal_value > 1 THEN 'equal_' || is_equal_value END AS label
FROM {{row_count_alerts}}
