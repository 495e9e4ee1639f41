-- Cleaned CRM order lines.
SELECT * REPLACE (
    CASE WHEN sls_ord_num NOT IN ${null_tokens} THEN sls_ord_num END AS sls_ord_num,
    CASE WHEN sls_prd_key NOT IN ${null_tokens} THEN sls_prd_key END AS sls_prd_key,
    CASE WHEN sls_order_dt BETWEEN 16770922 AND 22620411
        THEN try_strptime(sls_order_dt::VARCHAR, '%Y%m%d')::DATE END AS sls_order_dt,
    CASE WHEN sls_ship_dt BETWEEN 16770922 AND 22620411
        THEN try_strptime(sls_ship_dt::VARCHAR, '%Y%m%d')::DATE END AS sls_ship_dt,
    CASE WHEN sls_due_dt BETWEEN 16770922 AND 22620411
        THEN try_strptime(sls_due_dt::VARCHAR, '%Y%m%d')::DATE END AS sls_due_dt,
    CASE WHEN NOT isnan(sls_sales) THEN sls_sales END AS sls_sales,
    CASE WHEN NOT isnan(sls_price) THEN sls_price END AS sls_price
)
FROM sales_details
