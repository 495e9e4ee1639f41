WITH cells AS (
    SELECT
        *,
        column_name NOT IN (
            'cst_id', 'prd_id', 'prd_cost', 'sls_cust_id', 'sls_order_dt', 'sls_ship_dt',
            'sls_due_dt', 'sls_sales', 'sls_quantity', 'sls_price'
        ) AS is_text,
        if(column_name IN (
            'cst_marital_status', 'cst_gndr', 'cst_create_date', 'prd_line', 'prd_start_dt',
            'prd_end_dt', 'bdate', 'gen', 'maintenance'
        ), 10, 255) AS width
    FROM ${feed_cells}
)
SELECT
    table_name, column_name, count(row_no) AS row_count,
    count(row_no) - count(value) AS missing_count, count(DISTINCT value) AS distinct_count,
    if(is_text, count(*) FILTER (value LIKE ' %' OR value LIKE '% '), NULL) AS padded_count,
    if(is_text, max(length(value)), NULL)::INT AS max_length,
    if(is_text, count(*) FILTER (length(value) > width), NULL) AS too_long_count
FROM cells
GROUP BY table_name, column_name, is_text
