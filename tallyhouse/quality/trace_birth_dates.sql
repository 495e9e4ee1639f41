SELECT
    'bdate' AS column_name, bdate AS delivered,
    CASE WHEN regexp_full_match(bdate, '\d{4}-\d\d-\d\d')
        AND bdate BETWEEN '1677-09-22' AND '2262-04-11' THEN try_cast(bdate AS DATE) END AS cleaned,
    count(*) AS row_count
FROM cust_az12
GROUP BY bdate
