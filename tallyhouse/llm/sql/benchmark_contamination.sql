WITH texts AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM {{lower_case_documents}}
), items AS (
    SELECT CAST(item_id AS VARCHAR) AS item_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM benchmark
), windows AS (
    SELECT item_id, least(len(words), 10) AS width, array_to_string(words[start:start + 9], ' ') AS passage
    FROM items, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS starts(start)
    WHERE len(words) > 0
), passages AS (
    SELECT doc_id, width, start, array_to_string(words[start:start + width - 1], ' ') AS passage
    FROM texts, (SELECT DISTINCT width FROM windows),
        unnest(generate_series(1, len(words) - width + 1)) AS starts(start)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM passages JOIN windows USING (width, passage), unnest(range(start, start + width)) AS places(place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
