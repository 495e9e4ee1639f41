SELECT
    extracted_at::DATE AS extract_date,
    count(*) AS update_count,
    count(*) - count(order_date) AS undated_count,
    count(*) FILTER (extracted_at::DATE - order_date > 7) AS late_count,
    max(extracted_at::DATE - order_date)::INT AS max_lag_days,
    coalesce(sum(sales_amount::DECIMAL(28, 8)), 0)::DOUBLE AS total_sales
FROM ${distinct_sales_updates}
GROUP BY extract_date
