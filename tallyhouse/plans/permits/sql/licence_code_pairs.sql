SELECT *, CASE WHEN works_code LIKE '%FS%' THEN works_code[:30] ELSE works_code[:24] END AS project_code
FROM (
    SELECT licence, works_code FROM permit_sources
    UNION SELECT builders_license, sub_prj_code_auto FROM permits
    UNION SELECT builders_license, sub_prj_code_force FROM permits
)
WHERE licence IS NOT NULL AND works_code IS NOT NULL
