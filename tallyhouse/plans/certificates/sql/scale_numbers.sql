SELECT id, generate_subscripts(integers, 1)::INT AS position, unnest(integers) AS integer_part,
       coalesce(unnest(fractions), '') AS fraction_part
FROM (
    SELECT id, regexp_extract_all(scale_text, '(\d+)(\.\d+)?', 1) AS integers,
           regexp_extract_all(scale_text, '(\d+)(\.\d+)?', 2) AS fractions
    FROM certificates
)
