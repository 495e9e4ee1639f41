WITH records AS (
    SELECT customer_id, first_name, last_name, marital_status, NULL::TIMESTAMP AS valid_from
    FROM ${customer_master}
    UNION ALL
    SELECT cst_id, cst_firstname, cst_lastname, cst_marital_status, extracted_at
    FROM ${accepted_customer_updates}
    QUALIFY update_id = max(update_id) OVER (PARTITION BY cst_id, extracted_at)
), changes AS (
    SELECT * FROM records
    QUALIFY [first_name, last_name, marital_status] IS DISTINCT FROM
        lag([first_name, last_name, marital_status])
            OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
)
SELECT
    customer_id, (row_number() OVER in_time)::INT AS version, first_name, last_name,
    marital_status, valid_from, lead(valid_from) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
