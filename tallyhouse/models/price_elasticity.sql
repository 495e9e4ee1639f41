SELECT
    category, count(*) AS line_count, count(DISTINCT product_key) AS product_count,
    CASE WHEN bool_or(repriced) THEN sum(x * y) / sum(x * x) END AS elasticity
FROM (
    SELECT
        category, product_key,
        ln(unit_price) - avg(ln(unit_price)) OVER product AS x,
        ln(quantity) - avg(ln(quantity)) OVER product AS y,
        min(unit_price) OVER product < max(unit_price) OVER product AS repriced
    FROM ${described_sales}
    WHERE category IS NOT NULL AND quantity > 0 AND unit_price > 0
    WINDOW product AS (PARTITION BY product_key)
)
GROUP BY category
