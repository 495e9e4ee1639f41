SELECT
    cst_id AS customer_id, cst_key AS customer_key, cst_firstname AS first_name,
    cst_lastname AS last_name, cst_gndr AS gender, cst_marital_status AS marital_status,
    birth_date, country, cst_create_date AS create_date
FROM ${staged_customers} crm
LEFT JOIN (
    SELECT replace(cid, 'NASA', '') AS cst_key, max(bdate) AS birth_date
    FROM ${staged_demographics} GROUP BY ALL
) births USING (cst_key)
LEFT JOIN (
    SELECT cid AS cst_key, max(cntry) AS country FROM ${staged_locations} GROUP BY ALL
) places USING (cst_key)
WHERE cst_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY cst_id
    ORDER BY cst_create_date DESC, cst_key DESC, cst_firstname DESC, cst_lastname DESC,
        cst_gndr DESC, cst_marital_status DESC
) = 1
