SELECT function_name,
       (row_number() OVER (PARTITION BY function_name ORDER BY failures DESC, first_id))::INT AS place,
       message, failures, first_id
FROM (
    SELECT function_name,
           regexp_replace(regexp_replace(sql_log, '^[\s\v]+|[\s\v]+$', '', 'g'), '[0-9]+', '#', 'g') AS message,
           count(*) AS failures, min(id) AS first_id
    FROM exec_log
    WHERE sql_status = '失败' AND sql_log IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 3
