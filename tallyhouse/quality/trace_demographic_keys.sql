SELECT
    'cid' AS column_name, cid AS delivered,
    CASE WHEN cid NOT IN ${null_tokens} THEN replace(cid, 'NASA', '') END AS cleaned,
    count(*) AS row_count
FROM cust_az12
GROUP BY cid
