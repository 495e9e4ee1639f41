WITH places AS (
    SELECT replace(cid, '-', '') AS customer_key, max(cntry) AS spelling
    FROM loc_a101
    WHERE cid NOT IN ${null_tokens} AND (cntry = 'NA' OR cntry NOT IN ${null_tokens})
    GROUP BY ALL
)
SELECT mapping.country, coalesce(status, 'missing') AS status,
    count(DISTINCT master.customer_id) AS customer_count,
    count(DISTINCT sales.customer_id) AS buyer_count,
    count(is_sale) AS line_count, coalesce(sum(amount), 0)::DOUBLE AS total_sales
FROM ${customer_master} master
FULL JOIN (SELECT *, true AS is_sale FROM ${decimal_sales}) sales USING (customer_id)
LEFT JOIN places USING (customer_key)
LEFT JOIN ${unify_country_spellings} mapping USING (spelling)
GROUP BY 1, 2
