SELECT filename, permit_no, issue_date, count(DISTINCT project_code) AS candidates, min(project_code) AS project_code
FROM (
    SELECT * FROM {{page_fields}}
    WHERE permit_no IS NOT NULL
    QUALIFY page_no = min(page_no) OVER (PARTITION BY filename)
)
LEFT JOIN project_registry ON regexp_replace(planning_permit, '\D', '', 'g') = permit_no
GROUP BY filename, permit_no, issue_date
