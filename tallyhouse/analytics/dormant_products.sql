SELECT
    prd_key AS product_key, count(sales.product_key) AS line_count,
    max(order_date) AS last_order_date, coalesce(sum(amount), 0)::DOUBLE AS total_sales
FROM (SELECT DISTINCT prd_key FROM ${staged_products} WHERE prd_key IS NOT NULL) catalogue
LEFT JOIN ${decimal_sales} sales ON prd_key = sales.product_key
GROUP BY prd_key
HAVING count(*) FILTER (order_date >= '2024-01-01') = 0
