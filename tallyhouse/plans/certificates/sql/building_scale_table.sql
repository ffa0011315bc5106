SELECT id,
       arg_max(amount, position) FILTER (attr_key IN ('建筑面积', '总建筑面积')) AS floor_area,
       arg_max(amount, position) FILTER (attr_key = '用地面积') AS land_area,
       arg_max(amount, position) FILTER (attr_key IN ('计容面积', '其中计容面积')) AS counted_area,
       arg_max(amount, position) FILTER (attr_key = '不计容面积') AS uncounted_area,
       arg_max(amount, position) FILTER (attr_key = '基底面积') AS footprint_area,
       arg_max(amount, position) FILTER (attr_key IN ('地上建筑面积', '其中地上建筑面积')) AS area_above,
       arg_max(amount, position) FILTER (attr_key IN ('地下建筑面积', '地下室建筑面积', '其中地下室建筑面积')) AS area_below,
       arg_max(amount, position) FILTER (attr_key = '建筑高度') AS height,
       NULL::DOUBLE AS floors_below,
       arg_max(amount, position) FILTER (attr_key IN ('建筑层数', '地上')) AS floors_above,
       arg_max(raw_value, position) FILTER (attr_key IN ('建筑层数', '地上') AND kind = 'list') AS floors_raw
FROM certificates LEFT JOIN {{scale_values}} USING (id)
GROUP BY id
