WITH digits AS (
    SELECT unnest(string_split('零一二三四五六七八九壹贰叁肆伍陆柒捌玖两', '')) AS sign,
           unnest(range(10) || range(1, 10) || [2]) AS worth
), numerals AS (
    SELECT sign AS numeral, worth FROM digits
    UNION ALL
    SELECT tens.sign || ten || ones.sign, 10 * tens.worth + ones.worth
    FROM (FROM digits UNION ALL SELECT '', 1) tens,
         (VALUES ('十'), ('拾')) t(ten),
         (FROM digits UNION ALL SELECT '', 0) ones
), kinds AS (
    SELECT *, regexp_extract(raw_value, '^地(.{0,4})层', 1)[2:] AS written,
           CASE WHEN contains(raw_value, '、') THEN 'list'
                WHEN regexp_matches(raw_value, '^地.{0,4}层') THEN 'floors'
                ELSE 'number' END AS kind
    FROM {{scale_attributes}}
)
SELECT id, position, attr_key, raw_value, kind,
       CASE WHEN kind = 'floors' AND regexp_full_match(written, '\d+') THEN written::DOUBLE
            WHEN kind = 'floors' THEN worth
            WHEN kind = 'number' AND regexp_full_match(number_text, '\d+\.?\d*') THEN nullif(number_text::DOUBLE, 0)
       END AS amount
FROM kinds LEFT JOIN numerals ON numeral = written
WHERE kind = 'list' OR amount IS NOT NULL
