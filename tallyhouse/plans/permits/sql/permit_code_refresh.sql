WITH unmatched AS (SELECT * FROM {{permit_code_backfill}} UNION ALL BY NAME SELECT * FROM {{manual_permits}})
SELECT * FROM {{matched_permits}}
