WITH repaired AS (
    SELECT coalesce(prj_code_auto, prj_code_force) AS project, contract_price FROM {{permit_code_refresh}}
), certified AS (
    SELECT certificate_no, floor_area
    FROM {{certificate_load}} JOIN {{building_scale_table}} USING (id)
    WHERE certificate_no <> ''
)
SELECT project_code,
       (SELECT count(DISTINCT works_code) FROM project_registry r WHERE r.project_code = p.project_code) AS works_count,
       (SELECT count(*) FROM repaired WHERE project = p.project_code) AS permit_count,
       (SELECT coalesce(sum(contract_price), 0) FROM repaired WHERE project = p.project_code)::DECIMAL(28, 2)
           AS contract_total,
       (SELECT count(DISTINCT item_id) FROM approval_items JOIN project_registry r USING (works_code)
        WHERE r.project_code = p.project_code) AS item_count,
       (SELECT count(DISTINCT person_id) FROM staff_records
        WHERE record_kind = 'project_member' AND is_deleted = 0 AND prj_code = p.project_code) AS staff_count,
       (SELECT max(floor_area) FROM certified JOIN project_registry r ON certificate_no = planning_permit
        WHERE r.project_code = p.project_code) AS largest_floor_area
FROM (SELECT DISTINCT project_code FROM project_registry WHERE project_code IS NOT NULL) p
