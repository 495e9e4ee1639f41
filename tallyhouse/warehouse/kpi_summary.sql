WITH figures AS (
    SELECT
        coalesce(sum(amount), 0) AS total,
        count(*) AS total_orders,
        (SELECT count(*) FROM ${dim_customers}) AS total_customers,
        (SELECT count(*) FROM ${dim_products}) AS total_products,
        (total * 100)::DOUBLE AS cents
    FROM ${decimal_sales}
)
SELECT
    total::DOUBLE AS total_sales, total_orders, total_customers, total_products,
    total::DOUBLE / greatest(total_orders, 1) AS avg_order_value,
    '$' || format('{:,.2f}', round_even(cents, 0) / 100) AS sales_label,
    format('{:,}', total_orders) AS orders_label,
    format('{:,}', total_customers) AS customers_label,
    format('{:,}', total_products) AS products_label,
    '$' || format('{:,.2f}', round_even(cents / greatest(total_orders, 1), 0) / 100)
        AS average_label
FROM figures
