WITH audited(table_name, column_name, delivered) AS (
    SELECT 'cust_info', 'cst_create_date', list(cst_create_date) FROM cust_info
    UNION ALL SELECT 'cust_info_updates', 'cst_create_date', list(cst_create_date)
    FROM cust_info_updates
    UNION ALL SELECT 'prd_info', 'prd_start_dt', list(prd_start_dt) FROM prd_info
    UNION ALL SELECT 'prd_info', 'prd_end_dt', list(prd_end_dt) FROM prd_info
    UNION ALL SELECT 'cust_az12', 'bdate', list(bdate) FROM cust_az12
    UNION ALL SELECT 'sales_details', 'sls_order_dt', list(sls_order_dt::VARCHAR) FROM sales_details
    UNION ALL SELECT 'sales_details', 'sls_ship_dt', list(sls_ship_dt::VARCHAR) FROM sales_details
    UNION ALL SELECT 'sales_details', 'sls_due_dt', list(sls_due_dt::VARCHAR) FROM sales_details
), parsed AS (
    SELECT
        table_name, column_name, row_count,
        CASE WHEN cell NOT IN ${null_tokens} THEN cell END AS value,
        table_name NOT IN ('cust_az12', 'sales_details') AS is_strict,
        CASE WHEN table_name = 'sales_details' AND length(cell) = 8
            THEN try_strptime(cell, '%Y%m%d')::DATE
            WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d') AND cell >= '0001'
            THEN try_cast(cell AS DATE) END AS any_day,
        CASE WHEN is_strict OR any_day BETWEEN '1677-09-22' AND '2262-04-11' THEN any_day END AS day
    FROM (
        SELECT
            table_name, column_name, coalesce(len(delivered), 0) AS row_count,
            unnest(coalesce(delivered, [NULL])) AS cell
        FROM audited
    )
)
SELECT
    table_name, column_name, row_count - count(value) AS missing_count, count(day) AS valid_count,
    count(value) - count(day) AS invalid_count, min(day) AS first_date, max(day) AS last_date,
    is_strict AND invalid_count > 0 AS blocks_load
FROM parsed
GROUP BY table_name, column_name, row_count, is_strict
