WITH cust_info AS (
    SELECT
        file_name, line_no, try_cast(split_part(cells[1], '.', 1) AS BIGINT) AS cst_id,
        cells[2] AS cst_key, cells[3] AS cst_firstname, cells[4] AS cst_lastname,
        cells[5] AS cst_marital_status, cells[6] AS cst_gndr, cells[7] AS cst_create_date
    FROM ${judged_branch_lines}
    WHERE table_name = 'cust_csv' AND reason IS NULL
)
SELECT * FROM ${staged_customers}
