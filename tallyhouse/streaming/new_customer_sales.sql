SELECT
    sale.update_id, customer_id, sale.extracted_at AS sale_at,
    record.update_id AS customer_update_id, record.extracted_at AS customer_at
FROM ${distinct_sales_updates} sale
ANTI JOIN cust_info known ON customer_id = known.cst_id
LEFT JOIN cust_info_updates record
    ON customer_id = record.cst_id
    AND record.extracted_at
        BETWEEN sale.extracted_at - INTERVAL 48 HOURS AND sale.extracted_at + INTERVAL 48 HOURS
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sale.update_id ORDER BY record.extracted_at, record.update_id
) = 1
