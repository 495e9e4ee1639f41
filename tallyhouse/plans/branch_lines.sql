-- Every line of the branch files with its unquoted fields, which are null if it is ill quoted.
WITH lines AS (
    SELECT 'sales_csv' AS table_name, *, [
        'sls_ord_num', 'sls_prd_key', 'sls_cust_id', 'sls_order_dt', 'sls_ship_dt', 'sls_due_dt',
        'sls_sales', 'sls_quantity', 'sls_price'
    ] AS expected
    FROM sales_csv
    UNION ALL
    SELECT 'cust_csv', *, [
        'cst_id', 'cst_key', 'cst_firstname', 'cst_lastname', 'cst_marital_status', 'cst_gndr',
        'cst_create_date'
    ]
    FROM cust_csv
), records AS (
    SELECT *, if(line_no = 1 AND line_text[1] = chr(65279), line_text[2:], line_text) AS record
    FROM lines
)
SELECT
    *,
    CASE WHEN record != '' AND regexp_full_match(record || ',', '(("([^"]|"")*"|[^,"]*),)+')
        THEN list_transform(
            regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
            lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
        )
    END AS fields
FROM records
