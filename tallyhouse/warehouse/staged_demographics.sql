-- Cleaned ERP demographics.
SELECT
    CASE WHEN cid NOT IN ${null_tokens} THEN cid END AS cid,
    CASE WHEN regexp_full_match(bdate, '\d{4}-\d\d-\d\d')
        AND bdate BETWEEN '1677-09-22' AND '2262-04-11' THEN try_cast(bdate AS DATE) END AS bdate,
    CASE WHEN gen = 'Male' THEN 'M'
        WHEN gen = 'Female' THEN 'F'
        WHEN gen NOT IN ${null_tokens} THEN gen END AS gen
FROM cust_az12
