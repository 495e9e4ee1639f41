SELECT
    country, month_start, count(*) AS line_count, count(wait) AS shipped_lines,
    count(wait) FILTER (ship_date > due_date) AS late_lines, avg(wait) AS avg_days,
    (list(wait ORDER BY wait) FILTER (wait IS NOT NULL))[(9 * count(wait) + 9) // 10]::INT
        AS p90_days
FROM (
    SELECT *, CASE WHEN ship_date >= order_date THEN ship_date - order_date END AS wait
    FROM ${described_sales}
)
WHERE order_date IS NOT NULL
GROUP BY country, month_start
