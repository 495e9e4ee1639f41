SELECT
    segments, category_key,
    count(*) FILTER (is_product) AS product_rows,
    count(*) FILTER (NOT is_product) AS category_rows,
    CASE WHEN category_rows = 0 THEN 'no_category' WHEN product_rows = 0 THEN 'no_product'
        ELSE 'matched' END AS status
FROM (
    SELECT
        segments, array_to_string(string_split(prd_key, '-')[1:segments], '_') AS category_key,
        true AS is_product
    FROM (SELECT prd_key, unnest([1, 2]) AS segments FROM ${staged_products})
    UNION ALL
    SELECT unnest([1, 2]), id, false FROM ${staged_categories}
)
GROUP BY segments, category_key
