WITH winners AS (SELECT * EXCLUDE (extracted_at) FROM ${latest_customer_updates})
SELECT * FROM winners
UNION ALL BY NAME
SELECT * FROM ${staged_customers} stored ANTI JOIN winners USING (cst_id)
