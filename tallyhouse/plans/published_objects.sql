SELECT 'fact_sales' AS object_name, count(*) AS row_count, sum(amount)::DOUBLE AS total_sales
FROM ${decimal_sales}
UNION ALL SELECT 'dim_customers', count(*), NULL FROM ${dim_customers}
UNION ALL SELECT 'dim_products', count(*), NULL FROM ${dim_products}
UNION ALL SELECT 'vw_sales_by_customer', count(*), sum(total)::DOUBLE FROM ${customer_totals}
UNION ALL SELECT 'vw_sales_by_product', count(*), sum(total)::DOUBLE FROM ${product_totals}
UNION ALL SELECT 'vw_sales_by_date', count(*), sum(total_sales::DECIMAL(28, 8))::DOUBLE
FROM ${sales_by_month}
