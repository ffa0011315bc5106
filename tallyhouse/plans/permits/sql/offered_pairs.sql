WITH trusted AS (
    SELECT * FROM permit_sources WHERE source_name = 'coded_1' QUALIFY count(*) OVER (PARTITION BY works_code) = 1
    UNION ALL
    SELECT * FROM permit_sources WHERE source_name <> 'coded_1'
)
SELECT CASE WHEN source_name = 'coded_1' AND works_code NOT LIKE '%FS%' THEN 1
            WHEN source_name = 'coded_1' AND works_code LIKE '%FS%' THEN 2
            WHEN source_name = 'coded_2' AND works_code NOT LIKE '%FS%' THEN 3
            WHEN source_name = 'coded_2' AND works_code LIKE '%FS%' THEN 4
            WHEN source_name = 'pair_1' THEN 5
            WHEN source_name = 'pair_2' THEN 6
            WHEN source_name = 'pair_3' THEN 7
            WHEN source_name = 'pair_4' AND prj_code IS NOT NULL THEN 8
            WHEN source_name = 'override' AND works_code IS NOT NULL THEN 9 END AS step_no,
       source_name, licence,
       {'project': CASE WHEN step_no IN (1, 3) THEN works_code[:24]
                        WHEN step_no IN (2, 4) THEN works_code[:30]
                        ELSE prj_code END,
        'works': works_code} AS pair
FROM trusted
WHERE step_no IS NOT NULL AND licence IS NOT NULL
