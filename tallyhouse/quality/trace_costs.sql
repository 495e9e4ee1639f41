SELECT
    'prd_cost' AS column_name, prd_cost AS delivered,
    CASE WHEN NOT isnan(prd_cost) THEN prd_cost ELSE 0 END AS cleaned, count(*) AS row_count
FROM prd_info
GROUP BY prd_cost
