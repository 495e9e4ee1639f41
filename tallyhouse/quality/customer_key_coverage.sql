SELECT
    customer_key,
    count(*) FILTER (feed = 'crm') AS crm_rows,
    count(*) FILTER (feed = 'demographics') AS demographic_rows,
    count(*) FILTER (feed = 'locations') AS location_rows,
    crm_rows * greatest(demographic_rows, 1) * greatest(location_rows, 1) AS dimension_rows
FROM (
    SELECT cst_key AS customer_key, 'crm' AS feed FROM ${staged_customers}
    UNION ALL SELECT replace(cid, 'NASA', ''), 'demographics' FROM ${staged_demographics}
    UNION ALL SELECT cid, 'locations' FROM ${staged_locations}
)
GROUP BY customer_key
HAVING [crm_rows, demographic_rows, location_rows] != [1, 1, 1]
