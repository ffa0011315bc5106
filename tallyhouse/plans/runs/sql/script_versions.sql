WITH runs AS (
    SELECT *, regexp_replace(sql_code, '''\d{4}-\d\d-\d\d''', '''?''', 'g') AS script
    FROM exec_log
    WHERE function_name IS NOT NULL AND work_id IS NOT NULL AND begin_time IS NOT NULL AND sql_code IS NOT NULL
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY function_name, work_id ORDER BY begin_time, id) AS run_no,
           run_no - row_number() OVER (PARTITION BY function_name, work_id, script ORDER BY begin_time, id) AS island
    FROM runs
), versions AS (
    SELECT function_name, work_id, script, count(*) AS runs, min(begin_time) AS valid_from, min(run_no) AS first_run
    FROM islands
    GROUP BY function_name, work_id, script, island
)
SELECT function_name, work_id, (row_number() OVER history)::INT AS version_no, script, runs, valid_from,
       lead(valid_from) OVER history AS valid_to
FROM versions
WINDOW history AS (PARTITION BY function_name, work_id ORDER BY first_run)
