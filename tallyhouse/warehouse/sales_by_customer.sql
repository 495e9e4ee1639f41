SELECT
    customer_id, first_name || ' ' || last_name AS customer_name, country, order_count,
    total::DOUBLE AS total_sales
FROM ${customer_totals}
ORDER BY total DESC NULLS FIRST, customer_id
