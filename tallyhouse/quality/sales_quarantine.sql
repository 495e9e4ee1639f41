SELECT
    * EXCLUDE (amount, month_start),
    concat_ws(
        ',',
        CASE WHEN order_number IS NULL OR product_key IS NULL OR customer_id IS NULL
            THEN 'missing_key' END,
        CASE WHEN order_date IS NULL THEN 'no_order_date' END,
        CASE WHEN ship_date < order_date OR due_date < order_date THEN 'date_order' END,
        CASE WHEN sales_amount IS NULL OR quantity IS NULL OR unit_price IS NULL
            THEN 'missing_measure' END,
        CASE WHEN abs(amount - quantity * unit_price::DECIMAL(28, 8)) > 0.005
            THEN 'amount_mismatch' END
    ) AS reasons
FROM ${decimal_sales}
WHERE reasons != ''
