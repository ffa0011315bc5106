-- Expects the permits to be matched under the name unmatched.
WITH p AS (
    SELECT *, nullif(regexp_replace(sub_prj_name, '[^\p{L}\p{Nd}\p{Nl}_]', '', 'g'), '') AS plain FROM unmatched
), r AS (
    SELECT *, regexp_replace(works_name, '[^\p{L}\p{Nd}\p{Nl}_]', '', 'g') AS plain FROM project_registry
)
SELECT * EXCLUDE (plain) REPLACE (
    coalesce(
        prj_code_force,
        (SELECT min(project_code) FROM r
         WHERE project_name = prj_name AND (length(prj_name) > 3 OR address = construction_address)),
        (SELECT min(project_code) FROM r WHERE planning_permit = prj_land_planning_permit)
    ) AS prj_code_force,
    coalesce(
        sub_prj_code_force,
        (SELECT min(works_code) FROM r WHERE project_code = prj_code_auto AND works_name = sub_prj_name),
        (SELECT min(works_code) FROM r WHERE project_code = prj_code_auto AND r.plain = p.plain),
        (SELECT min(works_code) FROM r
         WHERE r.plain = p.plain AND (length(sub_prj_name) > 10 OR address = construction_address))
    ) AS sub_prj_code_force)
FROM p
