-- Sales paired with product rows and added up per version.
SELECT
    product_id, product_name, category, subcategory, count(order_number) AS order_count,
    sum(quantity)::BIGINT AS total_quantity, sum(amount) AS total
FROM ${decimal_sales} sales JOIN ${dim_products} products USING (product_key)
GROUP BY ALL
