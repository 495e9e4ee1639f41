SELECT * EXCLUDE (total), total::DOUBLE AS total_sales
FROM ${product_totals}
ORDER BY total DESC NULLS FIRST, product_id
