SELECT * FROM permits UNION ALL BY NAME SELECT * FROM {{manual_permits}}
