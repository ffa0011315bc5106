WITH details AS (
    SELECT licence, date_of_issue, contract_price
    FROM permit_sources
    WHERE source_name = 'details'
    QUALIFY row_number() OVER (
        PARTITION BY licence ORDER BY date_of_issue DESC NULLS LAST, contract_price DESC NULLS LAST
    ) = 1
)
SELECT permits.* REPLACE (
    if(licence IS NULL, permits.date_of_issue, details.date_of_issue) AS date_of_issue,
    if(licence IS NULL, permits.contract_price, details.contract_price) AS contract_price
)
FROM permits LEFT JOIN details ON licence = builders_license
