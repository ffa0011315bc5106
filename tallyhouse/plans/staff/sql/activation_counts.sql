WITH chains AS (
    SELECT p.person_id, c.corp_code, m.prj_code,
           p.person_id IN (SELECT person_id FROM staff_records WHERE record_kind = 'exam') AS examined,
           p.is_deleted = 0 AND w.is_deleted = 0 AND c.is_deleted = 0 AND m.is_deleted = 0 AND j.is_deleted = 0
           AND p.person_id IN (SELECT person_id FROM staff_records WHERE record_kind = 'exam' AND is_deleted = 0)
           AND p.person_id IN (SELECT person_id FROM staff_records WHERE record_kind = 'training') AS trained
    FROM staff_records p
    JOIN staff_records w ON w.record_kind = 'work_info' AND w.person_id = p.person_id
    JOIN staff_records c ON c.record_kind = 'company_member' AND c.person_id = p.person_id
    JOIN staff_records m ON m.record_kind = 'project_member' AND m.person_id = p.person_id
    JOIN staff_records j ON j.record_kind = 'project' AND j.prj_code = m.prj_code
    WHERE p.record_kind = 'person'
), live_users AS (
    SELECT person_id FROM staff_records WHERE record_kind = 'person' AND is_deleted = 0
    INTERSECT
    SELECT person_id FROM staff_records WHERE record_kind = 'work_info' AND is_deleted = 0
)
SELECT CASE grouping(corp_code, prj_code) WHEN 0 THEN 'project' WHEN 1 THEN 'company' ELSE 'total' END AS grain,
       corp_code, prj_code,
       CASE WHEN grouping(corp_code) = 0 THEN count(DISTINCT person_id)
            ELSE (SELECT count(person_id) FROM live_users) END AS input_users,
       count(DISTINCT person_id) FILTER (examined) + count(DISTINCT person_id) FILTER (trained) AS user_activation
FROM chains
GROUP BY ROLLUP (corp_code, prj_code)
