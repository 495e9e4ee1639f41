SELECT
    order_number, min(customer_id) AS customer_id, min(order_date) AS order_date,
    max(ship_date) AS last_ship_date, count(*) AS line_count,
    count(DISTINCT product_key) AS product_count, count(DISTINCT customer_id) AS customer_count,
    sum(quantity)::BIGINT AS total_quantity, sum(amount)::DOUBLE AS total_sales
FROM ${decimal_sales}
WHERE order_number IS NOT NULL
GROUP BY order_number
