SELECT
    year(month_start)::INT AS year, month(month_start)::INT AS month, month_start,
    count(order_number) AS order_count, sum(amount)::DOUBLE AS total_sales
FROM ${decimal_sales}
GROUP BY month_start
ORDER BY month_start NULLS LAST
