WITH sold AS (
    SELECT product_key, year(order_date)::INT AS year, sum(amount) AS s, sum(quantity) AS q,
        s::DOUBLE / q AS p
    FROM ${decimal_sales}
    WHERE product_key IS NOT NULL AND order_date IS NOT NULL AND quantity > 0 AND sales_amount > 0
    GROUP BY 1, 2
)
SELECT category, year,
    coalesce(sum(s0), 0)::DOUBLE AS previous_sales,
    coalesce(sum((p - p0) * q), 0) AS price_effect,
    coalesce(sum((q - q0) * p0), 0) AS volume_effect,
    coalesce(sum(s) FILTER (s0 IS NULL), 0)::DOUBLE AS new_sales,
    coalesce(sum(s0) FILTER (s IS NULL), 0)::DOUBLE AS lost_sales,
    coalesce(sum(s), 0)::DOUBLE AS current_sales
FROM sold
FULL JOIN (SELECT product_key, year + 1 AS year, s AS s0, q AS q0, p AS p0 FROM sold) earlier
    USING (product_key, year)
LEFT JOIN ${product_categories} products USING (product_key)
WHERE year > (SELECT min(year) FROM sold) AND year <= (SELECT max(year) FROM sold)
GROUP BY ALL
