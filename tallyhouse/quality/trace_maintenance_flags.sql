SELECT
    'maintenance' AS column_name, maintenance AS delivered,
    CASE WHEN maintenance = 'Yes' THEN 'true' WHEN maintenance = 'No' THEN 'false'
        WHEN maintenance NOT IN ${null_tokens} THEN maintenance END AS cleaned,
    count(*) AS row_count, coalesce(sum(products), 0)::BIGINT AS product_count
FROM (SELECT CASE WHEN id NOT IN ${null_tokens} THEN id END AS id, maintenance FROM px_cat_g1v2) erp
LEFT JOIN (
    SELECT array_to_string(string_split(prd_key, '-')[1:2], '_') AS id, count(*) AS products
    FROM ${staged_products} GROUP BY ALL
) crm ON crm.id IS NOT DISTINCT FROM erp.id
GROUP BY maintenance
