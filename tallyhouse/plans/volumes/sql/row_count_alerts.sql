WITH series AS (
    SELECT table_name,
           list(row_count ORDER BY create_time DESC, id DESC) AS v,
           first({'id': id, 'table_id': table_id, 'time': create_time} ORDER BY create_time DESC, id DESC) AS newest
    FROM {{usable_snapshots}}
    WHERE create_time > TIMESTAMP '2024-01-22 12:00:00' AND NOT starts_with(table_name, 'dwd')
    GROUP BY table_name
    HAVING min(row_count) < max(row_count)
), moves AS (
    SELECT *, CASE WHEN v[2] = 0 THEN 'inf'::DOUBLE ELSE 100 * abs(v[1] - v[2])::DOUBLE / v[2] END AS moved
    FROM series
)
SELECT newest.id AS id, newest.table_id AS table_id, table_name,
       (list_position([x = v[1] FOR x IN v], false) - 2)::INT AS is_equal_value,
       CASE WHEN v[1] > v[2] AND moved >= today_more_value THEN moved ELSE 0 END AS is_over_more,
       CASE WHEN v[1] < v[2] AND moved >= today_less_value THEN moved ELSE 0 END AS is_over_less,
       newest.time AS create_time, v[1] AS row_count
FROM moves JOIN {{single_rules}} USING (table_name)
