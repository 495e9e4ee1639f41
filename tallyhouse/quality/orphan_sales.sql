SELECT
    dimension, missing_key, count(*) AS line_count, sum(amount)::DOUBLE AS total_sales,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM (
    SELECT 'customer' AS dimension, customer_id::VARCHAR AS missing_key, amount, order_date
    FROM ${decimal_sales} sales ANTI JOIN cust_info ON customer_id = cst_id
    UNION ALL
    SELECT 'product', product_key, amount, order_date
    FROM ${decimal_sales} sales ANTI JOIN prd_info ON product_key = prd_key
)
GROUP BY ALL
