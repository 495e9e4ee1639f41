-- Cleaned ERP locations.
SELECT
    CASE WHEN cid NOT IN ${null_tokens} THEN replace(cid, '-', '') END AS cid,
    CASE WHEN cntry NOT IN ${null_tokens} THEN cntry END AS cntry
FROM loc_a101
