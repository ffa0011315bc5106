SELECT attr_key,
       CASE WHEN attr_key IN ('建筑面积', '总建筑面积') THEN 'floor_area'
            WHEN attr_key = '用地面积' THEN 'land_area'
            WHEN attr_key IN ('计容面积', '其中计容面积') THEN 'counted_area'
            WHEN attr_key = '不计容面积' THEN 'uncounted_area'
            WHEN attr_key = '基底面积' THEN 'footprint_area'
            WHEN attr_key IN ('地上建筑面积', '其中地上建筑面积') THEN 'area_above'
            WHEN attr_key IN ('地下建筑面积', '地下室建筑面积', '其中地下室建筑面积') THEN 'area_below'
            WHEN attr_key = '建筑高度' THEN 'height'
            WHEN attr_key IN ('建筑层数', '地上') THEN 'floors_above' END AS loaded_as,
       count(*) AS mentions, count(kind) AS usable_values, min(raw_value) AS example
FROM {{scale_attributes}} LEFT JOIN {{scale_values}} USING (id, position, attr_key, raw_value)
GROUP BY attr_key
