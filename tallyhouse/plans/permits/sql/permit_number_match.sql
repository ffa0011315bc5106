WITH p AS (
    SELECT builders_license, prj_land_planning_permit, coalesce(prj_code_auto, prj_code_force) AS project_code
    FROM permits WHERE sub_prj_code_force IS NULL
), found AS (
    SELECT *,
           (SELECT min(works_code) FROM project_registry r
            WHERE r.project_code = p.project_code AND planning_permit = prj_land_planning_permit) AS by_text,
           (SELECT min(works_code) FROM project_registry r
            WHERE r.project_code = p.project_code
              AND regexp_replace(planning_permit, '\D', '', 'g')
                  = nullif(regexp_replace(prj_land_planning_permit, '\D', '', 'g'), '')) AS by_digits
    FROM p
)
SELECT builders_license, prj_land_planning_permit, project_code, coalesce(by_text, by_digits) AS works_code,
       CASE WHEN by_text IS NOT NULL THEN 'exact' ELSE 'digits' END AS match_rule
FROM found
WHERE works_code IS NOT NULL
