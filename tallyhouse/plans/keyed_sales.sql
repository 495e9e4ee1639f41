-- The merged sales with the keys that two loads of customers and product versions have given out.
WITH customer_keys AS (
    SELECT cst_id AS customer_id, row_number() OVER (ORDER BY min(turn), cst_id) AS customer_sk
    FROM (
        SELECT cst_id, 1 AS turn FROM cust_info
        UNION ALL SELECT cst_id, 2 FROM ${customer_upsert}
    )
    WHERE cst_id IS NOT NULL
    GROUP BY cst_id
),
product_keys AS (
    SELECT product_key AS version_key, valid_from,
        row_number() OVER (ORDER BY min(turn), product_key, valid_from) AS product_sk
    FROM (
        SELECT *, 1 AS turn FROM ${product_versions}
        UNION ALL (WITH prd_info AS (FROM prd_info_next) SELECT *, 2 FROM ${product_versions})
    )
    GROUP BY product_key, valid_from
)
SELECT sales.* EXCLUDE (update_id),
    coalesce(customer_sk, 0) AS customer_sk,
    coalesce((
        SELECT arg_max(product_sk, valid_from) FROM product_keys
        WHERE version_key = product_key AND valid_from <= order_date
    ), 0) AS product_sk
FROM ${sales_merge} sales LEFT JOIN customer_keys USING (customer_id)
