WITH winners AS (
    SELECT * EXCLUDE (update_id, extracted_at), update_id
    FROM ${distinct_sales_updates}
    WHERE order_number IS NOT NULL AND product_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_number, product_key ORDER BY extracted_at DESC, update_id DESC
    ) = 1
)
SELECT * FROM winners
UNION ALL BY NAME
SELECT * FROM ${fact_sales} stored ANTI JOIN winners USING (order_number, product_key)
