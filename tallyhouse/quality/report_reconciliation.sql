WITH matched AS (
    SELECT
        coalesce(amount, 0) AS amount,
        unnest(['sales_by_customer', 'sales_by_product', 'sales_by_category']) AS report,
        coalesce(unnest([customer_rows, product_rows, category_rows]), 0) AS matches
    FROM ${decimal_sales} sales
    LEFT JOIN (
        SELECT customer_id, count(*) AS customer_rows FROM ${dim_customers} GROUP BY ALL
    ) customers USING (customer_id)
    LEFT JOIN (
        SELECT product_key, count(*) AS product_rows, count(category) AS category_rows
        FROM ${dim_products} GROUP BY ALL
    ) products USING (product_key)
)
SELECT
    report,
    coalesce(sum(amount), 0)::DOUBLE AS fact_total,
    count(*) FILTER (matches = 0) AS dropped_lines,
    coalesce(sum(amount) FILTER (matches = 0), 0)::DOUBLE AS dropped_sales,
    coalesce(sum(matches - 1) FILTER (matches > 1), 0)::BIGINT AS extra_lines,
    coalesce(sum(amount * (matches - 1)) FILTER (matches > 1), 0)::DOUBLE AS extra_sales,
    coalesce(sum(amount * matches), 0)::DOUBLE AS report_total
FROM (VALUES ('sales_by_customer'), ('sales_by_product'), ('sales_by_category')) reports(report)
LEFT JOIN matched USING (report)
GROUP BY report
