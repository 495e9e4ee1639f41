WITH sales_details AS (
    SELECT
        file_name, line_no, cells[1] AS sls_ord_num, cells[2] AS sls_prd_key,
        try_cast(split_part(cells[3], '.', 1) AS BIGINT) AS sls_cust_id,
        days[1] AS sls_order_dt, days[2] AS sls_ship_dt, days[3] AS sls_due_dt,
        try_cast(cells[7] AS DOUBLE) AS sls_sales,
        try_cast(split_part(cells[8], '.', 1) AS BIGINT) AS sls_quantity,
        try_cast(cells[9] AS DOUBLE) AS sls_price
    FROM (
        SELECT *, list_transform(
            cells[4:6],
            lambda cell: if(regexp_full_match(cell, '\d{8}(\.0+)?'), cell[1:8], NULL)::BIGINT
        ) AS days
        FROM ${judged_branch_lines}
    )
    WHERE table_name = 'sales_csv' AND reason IS NULL
)
SELECT * FROM ${staged_sales}
