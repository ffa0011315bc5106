WITH series AS (
    SELECT run_time::DATE AS run_date, table_name,
           list(row_count ORDER BY create_time DESC, id DESC) AS v,
           first(id ORDER BY create_time DESC, id DESC) AS id
    FROM generate_series(TIMESTAMP '2024-01-02 12:00:00', TIMESTAMP '2024-01-30 12:00:00', INTERVAL 1 DAY) r(run_time)
    JOIN {{usable_snapshots}} ON create_time > run_time - INTERVAL 8 DAY AND create_time <= run_time
    WHERE NOT starts_with(table_name, 'dwd')
    GROUP BY run_time, table_name
    HAVING min(row_count) < max(row_count)
), moves AS (
    SELECT *, CASE WHEN v[2] = 0 THEN 'inf'::DOUBLE ELSE 100 * abs(v[1] - v[2])::DOUBLE / v[2] END AS moved
    FROM series
), alerts AS (
    SELECT run_date, table_name, id,
           (list_position([x = v[1] FOR x IN v], false) - 2)::INT AS is_equal_value,
           CASE WHEN v[1] > v[2] AND moved >= today_more_value THEN moved ELSE 0 END AS is_over_more,
           CASE WHEN v[1] < v[2] AND moved >= today_less_value THEN moved ELSE 0 END AS is_over_less
    FROM moves JOIN {{single_rules}} USING (table_name)
)
SELECT *,
       CASE WHEN is_over_less > 0 THEN 'today_less'
            WHEN is_over_more > 0 THEN 'today_more'
            WHEN is_equal_value > 1 THEN 'equal_' || is_equal_value END AS label
FROM alerts
WHERE label IS NOT NULL
