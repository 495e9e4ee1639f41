SELECT crm.*, cntry
FROM ${staged_customers} crm
LEFT JOIN ${staged_locations} erp ON cst_key IS NOT DISTINCT FROM cid
