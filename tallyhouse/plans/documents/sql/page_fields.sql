WITH dated AS (
    SELECT filename, page_no, replace(page_text, chr(10), ' ') AS one_line,
           regexp_extract(one_line, '\d{4} ?年 ?\d\d? ?月 ?\d\d? ?日') AS written_date
    FROM {{file_pages}}
    WHERE error IS NULL
), numbered AS (
    SELECT filename, page_no, nullif(replace(written_date, ' ', ''), '') AS issue_date,
           regexp_extract(replace(one_line, written_date, ''), '\d{15}') AS number,
           string_split(replace(replace(one_line, written_date, ''), number, ''), ' ') AS pieces
    FROM dated
), kept AS (
    SELECT *, length(piece) > 7 OR place = min(place) OVER (PARTITION BY filename, page_no) AS starts
    FROM (SELECT * EXCLUDE (pieces), generate_subscripts(pieces, 1) AS place, unnest(pieces) AS piece FROM numbered)
    WHERE length(piece) <= 7 OR NOT starts_with(piece, '注')
)
SELECT filename, page_no, issue_date, nullif(number, '') AS permit_no,
       string_agg(piece, '' ORDER BY place) FILTER (segment_no = 1) AS title,
       regexp_replace(string_agg(piece, '' ORDER BY place) FILTER (segment_no > 1), '[^\pL\pM\pN\pP\pS]', '', 'g')
           AS rest
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY filename, page_no ORDER BY place) AS segment_no FROM kept)
GROUP BY filename, page_no, issue_date, number
HAVING max(segment_no) >= 3
