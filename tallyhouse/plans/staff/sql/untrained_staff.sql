WITH live AS (SELECT * FROM staff_records WHERE is_deleted = 0), postings AS (
    SELECT DISTINCT prj_code, person_id,
           (SELECT max(t.recorded_at) FROM live t WHERE t.record_kind = 'training' AND t.person_id = m.person_id
            AND t.recorded_at <= TIMESTAMP '2024-01-30 12:00:00') AS last_training,
           EXISTS (SELECT 1 FROM live e WHERE e.record_kind = 'exam' AND e.person_id = m.person_id) AS has_exam
    FROM live m
    WHERE record_kind = 'project_member'
      AND prj_code IN (SELECT prj_code FROM live WHERE record_kind = 'project')
      AND person_id IN (SELECT person_id FROM live WHERE record_kind = 'person')
)
SELECT * FROM postings WHERE last_training IS NULL OR last_training <= TIMESTAMP '2024-01-16 12:00:00'
