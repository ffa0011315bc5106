WITH fields AS (
    SELECT id, scale_text,
           [coalesce([[e.field_value] FOR e IN entries IF e.field_name = name][-1], [''])[1]
            FOR name IN ['收件编号', '证书编号', '项目名称', '单体名称', '建设单位(个人)', '核发日期', '建设位置',
                         '附图及附件名称', 'sert_id']] AS v
    FROM certificates
)
SELECT id, v[1] AS receipt_no, v[2] AS certificate_no, v[3] AS project_name, v[4] AS building_name, v[5] AS builder,
       v[6] AS issued_on, v[7] AS site, scale_text, v[8] AS attachments, v[9] AS sert_id
FROM fields
