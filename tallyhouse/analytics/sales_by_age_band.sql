SELECT
    (CASE WHEN birth_date <= order_date AND age < 110 THEN age // 10 * 10 END)::INT AS age_band,
    gender, count(*) AS line_count, count(DISTINCT customer_id) AS customer_count,
    coalesce(sum(amount), 0)::DOUBLE AS total_sales
FROM (
    SELECT
        *,
        (strftime(order_date, '%Y%m%d')::INT - strftime(birth_date, '%Y%m%d')::INT) // 10000 AS age
    FROM ${described_sales}
)
GROUP BY ALL
