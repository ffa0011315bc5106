SELECT filename, string_agg(page_text, '' ORDER BY page_no) AS info
FROM {{cleaned_pages}}
GROUP BY filename
HAVING length(info) > 20
