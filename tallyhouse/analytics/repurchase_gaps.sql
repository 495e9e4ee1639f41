SELECT
    customer_id, count(*) AS purchase_days, median(gap)::DOUBLE AS median_gap,
    max(gap)::INT AS max_gap, arg_max(gap, order_date)::INT AS last_gap
FROM (
    SELECT
        *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM (SELECT DISTINCT customer_id, order_date FROM ${fact_sales})
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
)
GROUP BY customer_id
HAVING count(*) > 1
