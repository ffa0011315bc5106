WITH RECURSIVE single_offers AS (
    SELECT step_no, licence, min(pair) AS pair FROM {{offered_pairs}} GROUP BY ALL HAVING count(DISTINCT pair) = 1
), updated AS (
    SELECT 0 AS steps_done, * FROM permits
    UNION ALL
    SELECT p.* REPLACE (
               steps_done + 1 AS steps_done,
               CASE WHEN o.licence IS NULL THEN prj_code_auto ELSE o.pair.project END AS prj_code_auto,
               CASE WHEN o.licence IS NULL THEN sub_prj_code_auto ELSE o.pair.works END AS sub_prj_code_auto)
    FROM updated p
    LEFT JOIN single_offers o ON o.step_no = steps_done + 1 AND o.licence = builders_license
                             AND (o.step_no IN (1, 2, 9) OR sub_prj_code_auto IS NULL)
    WHERE steps_done < 9
)
SELECT * EXCLUDE (steps_done) FROM updated WHERE steps_done = 9
