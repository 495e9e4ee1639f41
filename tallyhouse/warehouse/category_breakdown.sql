SELECT category, subcategory, count(*) AS count
FROM ${dim_products}
WHERE category IS NOT NULL AND subcategory IS NOT NULL
GROUP BY category, subcategory
ORDER BY category, subcategory
