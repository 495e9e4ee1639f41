SELECT column_name, delivered, try_cast(delivered AS DATE) AS cleaned, count(*) AS row_count
FROM (
    SELECT 'cst_create_date' AS column_name, cst_create_date AS delivered FROM cust_info
    UNION ALL SELECT 'prd_start_dt', prd_start_dt FROM prd_info
    UNION ALL SELECT 'prd_end_dt', prd_end_dt FROM prd_info
)
GROUP BY column_name, delivered
