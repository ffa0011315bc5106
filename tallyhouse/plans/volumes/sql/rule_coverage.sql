-- NaN is found by its text, because DuckDB answers isnan() from Parquet statistics, which leave NaN out.
WITH tallies AS (
    SELECT table_name,
           (SELECT count(*) FROM row_snapshots s WHERE s.table_name = t.table_name) AS snapshots,
           (SELECT count(*) FROM row_rules r WHERE r.table_name = t.table_name) AS rule_rows,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM row_rules) r
            WHERE r.table_name = t.table_name) AS distinct_rules
    FROM (SELECT table_name FROM row_snapshots UNION SELECT table_name FROM row_rules) t
    WHERE table_name IS NOT NULL
)
SELECT *,
       CASE WHEN snapshots = 0 THEN 'unknown_table'
            WHEN starts_with(table_name, 'dwd') THEN 'excluded'
            WHEN rule_rows = 0 THEN 'no_rule'
            WHEN distinct_rules > 1 THEN 'conflicting'
            WHEN EXISTS (SELECT 1 FROM row_rules r WHERE r.table_name = tallies.table_name
                         AND 'nan' NOT IN (today_less_value::VARCHAR, today_more_value::VARCHAR)) THEN 'covered'
            ELSE 'incomplete' END AS verdict
FROM tallies
