WITH costed AS (
    SELECT
        category, month_start, amount, quantity * product_cost::DECIMAL(28, 8) AS line_cost,
        amount - line_cost AS line_margin
    FROM ${described_sales} sales
    LEFT JOIN ${product_versions} versions
        ON sales.product_key = versions.product_key
        AND order_date BETWEEN valid_from AND coalesce(valid_to, 'infinity')
    WHERE order_date IS NOT NULL
)
SELECT
    category, month_start, count(*) AS line_count, count(line_margin) AS costed_lines,
    coalesce(sum(amount) FILTER (line_margin IS NOT NULL), 0)::DOUBLE AS revenue,
    coalesce(sum(line_cost) FILTER (line_margin IS NOT NULL), 0)::DOUBLE AS cost,
    coalesce(sum(line_margin), 0)::DOUBLE AS margin
FROM costed
GROUP BY category, month_start
