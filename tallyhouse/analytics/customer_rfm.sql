SELECT
    * REPLACE (monetary::DOUBLE AS monetary),
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM (
    SELECT
        customer_id, (DATE '2025-01-01' - max(order_date))::INT AS recency_days,
        count(DISTINCT order_number) AS frequency, coalesce(round(sum(amount), 2), 0) AS monetary
    FROM ${decimal_sales}
    WHERE customer_id IS NOT NULL AND order_date < '2025-01-01'
    GROUP BY customer_id
)
