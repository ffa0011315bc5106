WITH sentences AS (
    SELECT id, [piece FOR piece IN regexp_split_to_array(
                    string_split(replace(replace(scale_text, ' ', ''), '：', ':'), '。')[1],
                    '[,，;；（）\t-\r\x{85}\p{Z}]')
                IF regexp_matches(piece, '.:.')] AS pieces
    FROM certificates
), divided AS (
    SELECT id, position::INT AS position, regexp_extract(piece, '^(.+):(.+)$', 1) AS attr_key,
           regexp_extract(piece, '^(.+):(.+)$', 2) AS raw_value
    FROM (SELECT id, generate_subscripts(pieces, 1) AS position, unnest(pieces) AS piece FROM sentences)
), measured AS (
    SELECT *, CASE WHEN contains(raw_value, '.') THEN regexp_extract(raw_value, '(\d+\.\d+)(\D+)', ['number', 'unit'])
                   ELSE regexp_extract(raw_value, '(\d+)(\D+)', ['number', 'unit']) END AS measure
    FROM divided
)
SELECT id, position, attr_key, raw_value,
       CASE WHEN measure.number <> '' THEN measure.number WHEN regexp_matches(raw_value, '^\d') THEN raw_value END
           AS number_text,
       nullif(measure.unit, '') AS unit
FROM measured
