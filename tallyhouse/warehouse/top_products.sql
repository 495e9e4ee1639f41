SELECT
    row_number() OVER (
        ORDER BY round(total, 2) DESC NULLS LAST, product_id, product_name, category, subcategory
    )::INT AS sales_rank,
    * EXCLUDE (total),
    total::DOUBLE AS total_sales
FROM ${product_totals}
ORDER BY sales_rank
LIMIT 10
