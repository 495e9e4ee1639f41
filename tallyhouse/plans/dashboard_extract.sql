SELECT
    'kpi' AS panel,
    unnest(['total_sales', 'total_orders', 'total_customers', 'total_products', 'avg_order_value'])
        AS label,
    NULL::VARCHAR AS detail,
    unnest([total_sales, total_orders, total_customers, total_products, avg_order_value]) AS figure
FROM ${kpi_summary}
UNION ALL SELECT 'trend', strftime(month_start, '%Y-%m'), NULL, total_sales FROM ${sales_by_month}
UNION ALL SELECT 'category_sales', category, NULL, total_sales FROM ${sales_by_category}
UNION ALL SELECT 'top_customers', customer_name, country, total_sales FROM ${top_customers}
UNION ALL SELECT 'top_products', product_name, category, total_sales FROM ${top_products}
UNION ALL SELECT 'demographics', attribute, value, count FROM ${customer_demographics}
UNION ALL SELECT 'countries', country, NULL, count FROM ${country_distribution}
UNION ALL SELECT 'categories', category, subcategory, count FROM ${category_breakdown}
