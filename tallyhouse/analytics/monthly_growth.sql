WITH sold AS (
    SELECT month_start, sum(amount) AS total FROM ${decimal_sales} GROUP BY month_start
), months AS (
    SELECT month_start, coalesce(total, 0) AS total
    FROM (
        SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
            AS month_start
        FROM sold
    ) calendar
    LEFT JOIN sold USING (month_start)
)
SELECT
    month_start,
    total::DOUBLE AS total_sales,
    (sum(total) OVER (PARTITION BY year(month_start) ORDER BY month_start))::DOUBLE AS year_to_date,
    total_sales / lag(if(round(total, 2) != 0, total::DOUBLE, NULL), 1) OVER in_time AS month_ratio,
    total_sales / lag(if(round(total, 2) != 0, total::DOUBLE, NULL), 12) OVER in_time AS year_ratio
FROM months
WINDOW in_time AS (ORDER BY month_start)
