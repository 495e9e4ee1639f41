SELECT country, count(*) AS count
FROM ${dim_customers}
WHERE country IS NOT NULL
GROUP BY country
ORDER BY count DESC, country
