SELECT crm.*, cat, subcat, maintenance
FROM (
    SELECT *, array_to_string(string_split(prd_key, '-')[1:2], '_') AS id FROM ${staged_products}
) crm
LEFT JOIN ${staged_categories} erp ON crm.id IS NOT DISTINCT FROM erp.id
