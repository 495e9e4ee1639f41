-- The fact table with its amount as a decimal and its order month.
SELECT
    *,
    sales_amount::DECIMAL(28, 8) AS amount,
    date_trunc('month', order_date)::DATE AS month_start
FROM ${fact_sales}
