SELECT m.licence AS builders_license, m.works_code[:24] AS prj_code_auto, m.works_code AS sub_prj_code_auto,
       m.works_name AS sub_prj_name, m.address AS construction_address, d.date_of_issue, d.contract_price
FROM permit_sources m
LEFT JOIN permit_sources d ON d.source_name = 'details' AND d.licence = m.licence
WHERE m.source_name IN ('manual_1', 'manual_2')
