SELECT
    year(order_date)::INT AS year,
    month(order_date)::INT AS month,
    count(order_number) FILTER (NOT merged) AS order_count_before,
    count(order_number) FILTER (merged) AS order_count_after,
    coalesce(sum(sales_amount::DECIMAL(28, 8)) FILTER (NOT merged), 0)::DOUBLE AS sales_before,
    coalesce(sum(sales_amount::DECIMAL(28, 8)) FILTER (merged), 0)::DOUBLE AS sales_after
FROM (
    SELECT *, false AS merged FROM ${fact_sales}
    UNION ALL BY NAME
    SELECT *, true AS merged FROM ${sales_merge}
)
GROUP BY ALL
