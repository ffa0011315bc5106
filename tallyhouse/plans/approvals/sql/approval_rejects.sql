WITH defs AS (SELECT DISTINCT * FROM flow_defs), judged AS (
    SELECT CASE WHEN count(s.def_kind) = 0 THEN 'no_step'
                WHEN count(g.def_kind) = 0 THEN 'no_stage'
                WHEN count(g.def_kind) > 1 THEN 'ambiguous' END AS problem, i.item_id
    FROM (SELECT *, row_number() OVER () AS row_no FROM approval_items) i
    LEFT JOIN defs s ON s.def_kind = 'step' AND s.flow_code = i.flow_code AND s.flow_version = i.flow_version
                    AND s.step_code = i.step_code AND s.step_version = i.step_version
    LEFT JOIN defs g ON g.def_kind = 'stage' AND g.flow_code = s.flow_code AND g.flow_version = s.flow_version
                    AND g.stage_no = s.stage_no
    GROUP BY i.row_no, i.item_id
    UNION ALL
    SELECT 'unknown_item', item_id FROM approval_history h
    WHERE NOT EXISTS (SELECT 1 FROM approval_items i WHERE i.item_id = h.item_id)
)
SELECT problem, item_id, count(*) AS row_total FROM judged WHERE problem IS NOT NULL GROUP BY ALL
