SELECT product_key, sales.* EXCLUDE (product_key), product_id, product_name, category, subcategory
FROM ${fact_sales} sales JOIN ${dim_products} products USING (product_key)
