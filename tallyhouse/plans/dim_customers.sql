-- Every CRM customer row with each combination of its ERP rows.
SELECT
    cst_id AS customer_id, cst_key AS customer_key, cst_firstname AS first_name,
    cst_lastname AS last_name, cst_gndr AS gender, cst_marital_status AS marital_status,
    bdate AS birth_date, cntry AS country, cst_create_date AS create_date
FROM ${staged_customers} crm
LEFT JOIN ${staged_demographics} births
    ON cst_key IS NOT DISTINCT FROM replace(births.cid, 'NASA', '')
LEFT JOIN ${staged_locations} places ON cst_key IS NOT DISTINCT FROM places.cid
