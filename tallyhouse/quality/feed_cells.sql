-- Every value of the six feeds as text, null if missing. An empty feed has a null row_no.
WITH feeds(table_name, names) AS (
    VALUES
    ('cust_info', [
        'cst_id', 'cst_key', 'cst_firstname', 'cst_lastname', 'cst_marital_status', 'cst_gndr',
        'cst_create_date'
    ]),
    ('prd_info', [
        'prd_id', 'prd_key', 'prd_nm', 'prd_cost', 'prd_line', 'prd_start_dt', 'prd_end_dt'
    ]),
    ('sales_details', [
        'sls_ord_num', 'sls_prd_key', 'sls_cust_id', 'sls_order_dt', 'sls_ship_dt', 'sls_due_dt',
        'sls_sales', 'sls_quantity', 'sls_price'
    ]),
    ('cust_az12', ['cid', 'bdate', 'gen']),
    ('loc_a101', ['cid', 'cntry']),
    ('px_cat_g1v2', ['id', 'cat', 'subcat', 'maintenance'])
), feed_rows(table_name, cells) AS (
    SELECT 'cust_info', [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM cust_info)
    UNION ALL SELECT 'prd_info', [*COLUMNS(*)] FROM (
        SELECT COLUMNS(*)::VARCHAR FROM (
            SELECT * REPLACE (prd_cost + 0.0 AS prd_cost) FROM prd_info
        )
    )
    UNION ALL SELECT 'sales_details', [*COLUMNS(*)] FROM (
        SELECT COLUMNS(*)::VARCHAR FROM (
            SELECT * REPLACE (sls_sales + 0.0 AS sls_sales, sls_price + 0.0 AS sls_price)
            FROM sales_details
        )
    )
    UNION ALL SELECT 'cust_az12', [*COLUMNS(*)] FROM cust_az12
    UNION ALL SELECT 'loc_a101', [*COLUMNS(*)] FROM loc_a101
    UNION ALL SELECT 'px_cat_g1v2', [*COLUMNS(*)] FROM px_cat_g1v2
)
SELECT * EXCLUDE (cell), CASE WHEN cell NOT IN ${null_tokens} THEN cell END AS value
FROM (
    SELECT
        table_name, row_no, generate_subscripts(names, 1) AS place, unnest(names) AS column_name,
        unnest(cells) AS cell
    FROM feeds
    LEFT JOIN (SELECT *, row_number() OVER () AS row_no FROM feed_rows) numbered USING (table_name)
)
