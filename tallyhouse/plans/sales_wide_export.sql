SELECT
    sales.*, year(order_date)::INT AS year, month(order_date)::INT AS month,
    first_name || ' ' || last_name AS customer_name, country, category
FROM ${fact_sales} sales
LEFT JOIN ${customer_master} customers USING (customer_id)
LEFT JOIN ${product_categories} products USING (product_key)
