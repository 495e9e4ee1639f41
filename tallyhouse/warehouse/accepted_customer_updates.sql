-- Cleaned customer updates that have an id and no invalid create date, each delivery once.
WITH cust_info AS (
    SELECT DISTINCT *, coalesce(cst_create_date IN ${null_tokens}, true) AS undated
    FROM cust_info_updates
)
SELECT * EXCLUDE (undated)
FROM ${staged_customers}
WHERE cst_id IS NOT NULL AND (undated OR cst_create_date IS NOT NULL)
