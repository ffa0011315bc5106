SELECT year(date_of_issue)::INT AS issue_year, count(*) AS permit_count, count(sub_prj_code_auto) AS by_licence,
       count(sub_prj_code_force) FILTER (sub_prj_code_auto IS NULL) AS by_name_only,
       permit_count - by_licence - by_name_only AS uncoded,
       count(*) FILTER (sub_prj_code_auto <> sub_prj_code_force) AS disagreeing,
       coalesce(sum(contract_price) FILTER (coalesce(sub_prj_code_auto, sub_prj_code_force) IS NULL), 0)::DECIMAL(28, 2)
           AS uncoded_price
FROM {{permit_code_refresh}}
GROUP BY issue_year
