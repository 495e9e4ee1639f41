SELECT
    attribute, value, count(*) AS count,
    count(*) / sum(count(*)) OVER (PARTITION BY attribute) AS share
FROM (
    SELECT
        unnest(['gender', 'marital_status']) AS attribute, unnest([gender, marital_status]) AS value
    FROM ${dim_customers}
)
WHERE value IS NOT NULL
GROUP BY attribute, value
ORDER BY attribute, count DESC, value
