-- Each sale with its customer's master record and its product's category.
SELECT *
FROM ${decimal_sales} sales
LEFT JOIN ${customer_master} customers USING (customer_id)
LEFT JOIN ${product_categories} products USING (product_key)
