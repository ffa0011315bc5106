WITH live AS (SELECT * FROM staff_records WHERE is_deleted = 0 AND person_id IS NOT NULL), members AS (
    SELECT corp_code, person_id, DATE '2024-01-24' + unnest(range(7))::INT AS activity_day
    FROM (SELECT DISTINCT corp_code, person_id FROM live WHERE record_kind = 'company_member' AND corp_code IS NOT NULL)
), activities AS (
    SELECT DISTINCT person_id, record_kind, recorded_at::DATE AS done_on FROM live
    WHERE record_kind IN ('exam', 'training')
)
SELECT corp_code, activity_day, count(DISTINCT m.person_id) AS members,
       count(DISTINCT a.person_id) FILTER (record_kind = 'exam' AND done_on = activity_day) AS examinees,
       count(DISTINCT a.person_id) FILTER (record_kind = 'training' AND done_on = activity_day) AS trainees,
       examinees + trainees AS activation,
       count(DISTINCT a.person_id) FILTER (done_on BETWEEN activity_day - 6 AND activity_day) AS active_week
FROM members m LEFT JOIN activities a ON a.person_id = m.person_id
GROUP BY corp_code, activity_day
