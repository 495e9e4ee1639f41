-- Cleaned CRM product versions.
SELECT
    prd_id,
    CASE WHEN prd_key NOT IN ${null_tokens} THEN prd_key END AS prd_key,
    CASE WHEN prd_nm NOT IN ${null_tokens} THEN prd_nm END AS prd_nm,
    CASE WHEN NOT isnan(prd_cost) THEN prd_cost ELSE 0 END AS prd_cost,
    CASE WHEN prd_line NOT IN ${null_tokens} THEN prd_line END AS prd_line,
    try_cast(prd_start_dt AS DATE) AS prd_start_dt,
    try_cast(prd_end_dt AS DATE) AS prd_end_dt
FROM prd_info
