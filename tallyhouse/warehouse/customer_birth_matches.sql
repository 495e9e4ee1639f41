SELECT crm.*, bdate
FROM ${staged_customers} crm
LEFT JOIN ${staged_demographics} erp ON cst_key IS NOT DISTINCT FROM replace(cid, 'NASA', '')
