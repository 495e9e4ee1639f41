SELECT
    country, year,
    row_number() OVER (PARTITION BY country, year ORDER BY round(total, 2) DESC, product_key)::INT
        AS sales_rank,
    product_key, line_count, total::DOUBLE AS total_sales
FROM (
    SELECT
        country, year(order_date)::INT AS year, product_key, count(*) AS line_count,
        sum(amount) AS total
    FROM ${described_sales}
    WHERE COLUMNS(['country', 'order_date', 'product_key', 'amount']) IS NOT NULL
    GROUP BY ALL
)
QUALIFY sales_rank <= 10
