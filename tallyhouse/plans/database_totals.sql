SELECT
    'dim_customers' AS table_name, count(*) AS row_count,
    (SELECT count(*) FROM ${dim_customers} WHERE COLUMNS(*) IS NOT NULL) AS complete_rows,
    max(create_date) AS last_date, NULL::DOUBLE AS amount_total
FROM ${dim_customers}
UNION ALL
SELECT
    'dim_products', count(*), (SELECT count(*) FROM ${dim_products} WHERE COLUMNS(*) IS NOT NULL),
    max(start_date), sum(product_cost::DECIMAL(28, 8))::DOUBLE
FROM ${dim_products}
UNION ALL
SELECT
    'fact_sales', count(*), (SELECT count(*) FROM ${fact_sales} WHERE COLUMNS(*) IS NOT NULL),
    max(order_date), sum(amount)::DOUBLE
FROM ${decimal_sales}
