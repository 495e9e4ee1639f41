WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY product_key) AS orders FROM ${basket_contents}
)
SELECT
    a.product_key AS product_a, b.product_key AS product_b, count(*) AS pair_orders,
    a.orders AS orders_a, b.orders AS orders_b,
    count(*) * (SELECT count(DISTINCT order_number) FROM contents) / a.orders / b.orders AS lift
FROM contents a JOIN contents b ON a.order_number = b.order_number AND a.product_key < b.product_key
GROUP BY a.product_key, b.product_key, a.orders, b.orders
HAVING count(*) >= 5
