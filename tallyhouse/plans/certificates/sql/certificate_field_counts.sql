SELECT e.field_name AS field_name, count(*) AS mentions, count(DISTINCT id) AS records,
       count(*) FILTER (coalesce(e.field_value, '') = '') AS blank_values,
       count(DISTINCT e.field_value) AS distinct_values,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       e.field_name IN ('收件编号', '证书编号', '项目名称', '单体名称', '建设单位(个人)', '核发日期', '建设位置',
                        '附图及附件名称', 'sert_id') AS loaded
FROM (SELECT id, fetched_at, unnest(entries) AS e FROM certificates)
WHERE e.field_name IS NOT NULL
GROUP BY e.field_name
