SELECT
    category,
    coalesce(sum(amount), 0)::DOUBLE AS total_sales,
    total_sales / nullif(sum(sum(amount)) OVER (), 0)::DOUBLE AS share
FROM ${decimal_sales} sales JOIN ${dim_products} products USING (product_key)
WHERE category IS NOT NULL
GROUP BY category
ORDER BY category
