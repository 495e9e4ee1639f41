SELECT
    country, order_date, total::DOUBLE AS day_sales,
    (sum(total) OVER (in_time RANGE INTERVAL 6 DAYS PRECEDING))::DOUBLE AS sales_7d,
    (sum(total) OVER (in_time RANGE INTERVAL 27 DAYS PRECEDING))::DOUBLE AS sales_28d
FROM (
    SELECT country, order_date, coalesce(sum(amount), 0) AS total
    FROM ${described_sales}
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
WINDOW in_time AS (PARTITION BY country ORDER BY order_date)
