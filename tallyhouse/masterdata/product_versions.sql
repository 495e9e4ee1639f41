SELECT
    prd_key AS product_key, (row_number() OVER in_time)::INT AS version, prd_id AS product_id,
    prd_cost AS product_cost, prd_start_dt AS valid_from,
    lead(prd_start_dt) OVER in_time - 1 AS valid_to
FROM (
    SELECT * FROM ${staged_products}
    WHERE prd_key IS NOT NULL AND prd_start_dt IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY prd_key, prd_start_dt ORDER BY prd_id DESC NULLS LAST, prd_cost DESC
    ) = 1
)
WINDOW in_time AS (PARTITION BY prd_key ORDER BY prd_start_dt)
