SELECT g.milestone_type, g.standard_stage_no, g.stage_name, s.is_milestone, s.standard_step_code, s.step_name,
       h.serial_no, h.status, h.status_name, h.office, h.handler, h.handled_at, h.opinion,
       i.department, i.item_id, i.works_code, i.flow_code, i.flow_version, i.step_code, i.step_version
FROM approval_items i
JOIN flow_defs s ON s.def_kind = 'step' AND s.flow_code = i.flow_code AND s.flow_version = i.flow_version
                AND s.step_code = i.step_code AND s.step_version = i.step_version
JOIN flow_defs g ON g.def_kind = 'stage' AND g.flow_code = s.flow_code AND g.flow_version = s.flow_version
                AND g.stage_no = s.stage_no
LEFT JOIN approval_history h ON h.item_id = i.item_id
QUALIFY row_number() OVER (
    PARTITION BY i.works_code, i.item_id
    ORDER BY h.handled_at DESC NULLS FIRST, h.serial_no DESC,
             g.milestone_type NULLS FIRST, g.standard_stage_no NULLS FIRST, g.stage_name NULLS FIRST,
             s.is_milestone NULLS FIRST, s.standard_step_code NULLS FIRST, s.step_name NULLS FIRST,
             i.department NULLS FIRST, i.flow_code, i.flow_version, i.step_code, i.step_version
) = 1
