SELECT
    'cid' AS column_name, cid AS delivered,
    CASE WHEN cid NOT IN ${null_tokens} THEN replace(cid, '-', '') END AS cleaned,
    count(*) AS row_count
FROM loc_a101
GROUP BY cid
