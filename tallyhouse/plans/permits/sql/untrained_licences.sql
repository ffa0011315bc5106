WITH labels AS (
    SELECT licence, min(works_code) AS true_code
    FROM permit_sources
    WHERE source_name = 'override'
    GROUP BY licence
    HAVING count(DISTINCT works_code) = 1 AND true_code IN (SELECT works_code FROM project_registry)
)
SELECT builders_license, true_code
FROM permits LEFT JOIN labels ON licence = builders_license
WHERE builders_license IS NOT NULL
GROUP BY builders_license, true_code
HAVING true_code IS NULL OR (min(date_of_issue) < DATE '2022-01-01') IS NOT TRUE
