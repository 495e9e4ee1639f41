SELECT
    column_name, delivered,
    CASE WHEN delivered NOT IN ${null_tokens} THEN trim(delivered, ' ') END AS cleaned,
    count(*) AS row_count
FROM cust_info UNPIVOT INCLUDE NULLS (delivered FOR column_name IN (cst_firstname, cst_lastname))
GROUP BY column_name, delivered
