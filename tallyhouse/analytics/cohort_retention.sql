WITH sales AS (
    SELECT *, min(month_start) OVER (PARTITION BY customer_id) AS cohort_month
    FROM ${decimal_sales}
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM sales GROUP BY ALL
)
SELECT
    cohort_month, date_diff('month', cohort_month, month_start)::INT AS months_since,
    count(DISTINCT customer_id) AS active_customers, cohort_size,
    active_customers / cohort_size AS retention, coalesce(sum(amount), 0)::DOUBLE AS total_sales
FROM sales JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, month_start, cohort_size
