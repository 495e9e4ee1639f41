SELECT
    grouping(year, country, category)::INT AS rolled_up, year, country, category,
    count(*) AS line_count, count(DISTINCT customer_id) AS customer_count,
    coalesce(sum(amount), 0)::DOUBLE AS total_sales
FROM (SELECT *, year(order_date)::INT AS year FROM ${described_sales})
GROUP BY CUBE (year, country, category)
HAVING count(*) > 0
