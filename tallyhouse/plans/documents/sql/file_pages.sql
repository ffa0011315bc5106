WITH files AS (SELECT filename, content, string_split(try(decode(content)), chr(12)) AS pages FROM permit_files)
SELECT filename, generate_subscripts(pages, 1)::INT AS page_no, unnest(pages) AS page_text, NULL::VARCHAR AS error
FROM files
UNION ALL
SELECT filename, NULL, NULL, CASE WHEN content IS NULL THEN 'missing' ELSE 'undecodable' END
FROM files
WHERE pages IS NULL
