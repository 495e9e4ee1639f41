SELECT update_id, extracted_at, sales.customer_id, sales_amount, version, last_name, marital_status
FROM ${distinct_sales_updates} sales
LEFT JOIN ${customer_history} history
    ON sales.customer_id = history.customer_id
    AND coalesce(valid_from, '-infinity') <= extracted_at
    AND coalesce(valid_to, 'infinity') > extracted_at
