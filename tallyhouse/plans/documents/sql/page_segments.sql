WITH split_pages AS (
    SELECT filename, page_no,
           regexp_split_to_array(regexp_replace(page_text, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS lines
    FROM {{cleaned_pages}}
    WHERE page_text <> ''
), lines AS (
    SELECT *, length(line) > 12 AND regexp_matches(line, '。\d{15}') AS has_number
    FROM (SELECT filename, page_no, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line FROM split_pages)
), pieces AS (
    SELECT filename, page_no, 2 * line_no AS place,
           CASE WHEN has_number THEN regexp_replace(line, '\d{15}', '', 'g') ELSE line END AS piece,
           line_no = 1 OR length(line) > 12 OR regexp_matches(line, '^\d+年\d+月\d+日') AS starts
    FROM lines
    UNION ALL
    SELECT filename, page_no, 2 * line_no + 1, regexp_extract(line, '。(\d{15})', 1), true FROM lines WHERE has_number
)
SELECT filename, page_no, segment_no, string_agg(piece, '' ORDER BY place) AS segment_text
FROM (SELECT *, (sum(starts::INT) OVER (PARTITION BY filename, page_no ORDER BY place))::INT AS segment_no FROM pieces)
GROUP BY ALL
