SELECT step_no, source_name, licence, count(DISTINCT pair) AS pair_count, count(*) AS source_rows,
       (SELECT count(*) FROM permits WHERE builders_license = licence) AS permit_rows
FROM {{offered_pairs}}
GROUP BY step_no, source_name, licence
HAVING count(DISTINCT pair) > 1
