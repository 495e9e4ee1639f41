SELECT
    column_name, delivered,
    CASE WHEN delivered BETWEEN 16770922 AND 22620411
        THEN try_strptime(delivered::VARCHAR, '%Y%m%d')::DATE END AS cleaned,
    count(*) AS row_count
FROM sales_details
UNPIVOT INCLUDE NULLS (delivered FOR column_name IN (sls_order_dt, sls_ship_dt, sls_due_dt))
GROUP BY column_name, delivered
