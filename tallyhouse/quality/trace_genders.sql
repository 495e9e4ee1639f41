SELECT
    'gen' AS column_name, gen AS delivered,
    CASE WHEN gen IN ('Male', 'Female') THEN gen[1] WHEN gen NOT IN ${null_tokens} THEN gen END
        AS cleaned,
    count(*) AS row_count
FROM cust_az12
GROUP BY gen
