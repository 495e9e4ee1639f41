SELECT 'erp_customer_demographics' AS table_name, * FROM ${staged_demographics}
UNION ALL BY NAME SELECT 'erp_customer_location' AS table_name, * FROM ${staged_locations}
UNION ALL BY NAME SELECT 'erp_product_categories' AS table_name, * FROM ${staged_categories}
