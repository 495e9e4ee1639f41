-- The three views over the merged customers and sales.
WITH sales AS (SELECT *, sales_amount::DECIMAL(28, 8) AS amount FROM ${sales_merge}),
views AS (
    SELECT 'vw_sales_by_customer' AS view_name, customer_id, cntry AS country,
        cst_firstname || ' ' || cst_lastname AS customer_name,
        count(order_number) AS order_count, sum(amount) AS total
    FROM ${customer_upsert} crm
    LEFT JOIN ${staged_demographics} births
        ON cst_key IS NOT DISTINCT FROM replace(births.cid, 'NASA', '')
    LEFT JOIN ${staged_locations} places ON cst_key IS NOT DISTINCT FROM places.cid
    JOIN sales ON customer_id = cst_id
    GROUP BY customer_id, cst_firstname, cst_lastname, cntry
    UNION ALL BY NAME
    SELECT 'vw_sales_by_product' AS view_name, product_id, product_name, category, subcategory,
        count(order_number) AS order_count, sum(quantity)::BIGINT AS total_quantity,
        sum(amount) AS total
    FROM sales JOIN ${dim_products} products USING (product_key)
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'vw_sales_by_date' AS view_name, year(order_date) AS year, month(order_date) AS month,
        count(order_number) AS order_count, sum(amount) AS total
    FROM sales
    GROUP BY ALL
)
SELECT view_name, customer_id, customer_name, country, product_id, product_name, category,
    subcategory, year::INT AS year, month::INT AS month, order_count, total_quantity,
    total::DOUBLE AS total_sales
FROM views
