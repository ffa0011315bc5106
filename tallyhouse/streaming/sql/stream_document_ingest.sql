SELECT filename, coalesce(error, CASE WHEN info IS NULL THEN 'too_short' ELSE 'loaded' END) AS outcome, page_count, info
FROM (SELECT filename, max(error) AS error, max(page_no) AS page_count FROM {{file_pages}} GROUP BY filename)
LEFT JOIN {{document_ingest}} USING (filename)
