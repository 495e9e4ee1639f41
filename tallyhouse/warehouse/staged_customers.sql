-- Cleaned CRM customers. An invalid create date is null here.
SELECT * REPLACE (
    CASE WHEN cst_key NOT IN ${null_tokens} THEN cst_key END AS cst_key,
    CASE WHEN cst_firstname NOT IN ${null_tokens} THEN trim(cst_firstname, ' ') END
        AS cst_firstname,
    CASE WHEN cst_lastname NOT IN ${null_tokens} THEN trim(cst_lastname, ' ') END AS cst_lastname,
    CASE WHEN cst_marital_status NOT IN ${null_tokens} THEN cst_marital_status END
        AS cst_marital_status,
    CASE WHEN cst_gndr NOT IN ${null_tokens} THEN cst_gndr END AS cst_gndr,
    CASE WHEN regexp_full_match(cst_create_date, '\d{4}-\d\d-\d\d') AND cst_create_date >= '0001'
        THEN try_cast(cst_create_date AS DATE) END AS cst_create_date
)
FROM cust_info
