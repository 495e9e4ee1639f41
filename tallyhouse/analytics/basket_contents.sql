SELECT DISTINCT order_number, product_key
FROM ${fact_sales}
WHERE order_number IS NOT NULL AND product_key IS NOT NULL
