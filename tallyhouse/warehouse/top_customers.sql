SELECT
    row_number() OVER (
        ORDER BY round(total, 2) DESC NULLS LAST, customer_id, first_name, last_name, country
    )::INT AS sales_rank,
    customer_id, first_name || ' ' || last_name AS customer_name, country, order_count,
    total::DOUBLE AS total_sales
FROM ${customer_totals}
ORDER BY sales_rank
LIMIT 10
