SELECT works_code, standard_stage_no, count(*) AS item_count,
       count(*) FILTER (status = 'approved') AS approved,
       count(*) FILTER (status IN ('refused', 'withdrawn')) AS ended,
       item_count - approved - ended AS pending,
       count(*) FILTER (is_milestone = '1' AND coalesce(status, '') NOT IN ('approved', 'refused', 'withdrawn'))
           AS pending_milestones,
       max(handled_at) AS last_action, pending = 0 AND approved >= 1 AS complete
FROM {{latest_approval_status}}
WHERE works_code IS NOT NULL
GROUP BY works_code, standard_stage_no
