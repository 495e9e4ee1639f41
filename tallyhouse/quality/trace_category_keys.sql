SELECT
    'prd_key' AS column_name, prd_key AS delivered,
    CASE WHEN prd_key NOT IN ${null_tokens}
        THEN array_to_string(string_split(prd_key, '-')[1:2], '_') END AS cleaned,
    count(*) AS row_count
FROM prd_info
GROUP BY prd_key
