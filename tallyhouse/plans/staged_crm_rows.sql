SELECT 'crm_customer_info' AS table_name, * FROM ${staged_customers}
UNION ALL BY NAME SELECT 'crm_product_info' AS table_name, * FROM ${staged_products}
UNION ALL BY NAME SELECT 'crm_sales_details' AS table_name, * FROM ${staged_sales}
