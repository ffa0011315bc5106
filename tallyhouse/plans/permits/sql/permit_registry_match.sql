WITH unmatched AS (SELECT * FROM permits) SELECT * FROM {{matched_permits}}
