SELECT * EXCLUDE (update_id, extracted_at), update_id, extracted_at
FROM ${accepted_customer_updates}
QUALIFY row_number() OVER (PARTITION BY cst_id ORDER BY extracted_at DESC, update_id DESC) = 1
