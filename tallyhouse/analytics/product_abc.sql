SELECT
    product_key, total::DOUBLE AS total_sales, row_number() OVER ranked AS sales_rank,
    (sum(total) OVER ranked)::DOUBLE / (sum(total) OVER ())::DOUBLE AS cumulative_share,
    CASE WHEN 100 * (sum(total) OVER ranked - total) < 80 * sum(total) OVER () THEN 'A'
        WHEN 100 * (sum(total) OVER ranked - total) < 95 * sum(total) OVER () THEN 'B'
        ELSE 'C' END AS abc_class
FROM (SELECT product_key, round(sum(amount), 2) AS total FROM ${decimal_sales} GROUP BY ALL)
WHERE product_key IS NOT NULL AND total > 0
WINDOW ranked AS (ORDER BY total DESC, product_key)
