WITH lines AS (
    SELECT category, order_date, ship_date, due_date, amount
    FROM ${decimal_sales} sales LEFT JOIN ${product_categories} products USING (product_key)
    WHERE order_date <= coalesce(ship_date, order_date)
),
days AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS day
    FROM lines
),
touched AS (
    SELECT *, (ship_date > day) IS NOT FALSE AS is_open, is_open AND due_date < day AS is_overdue
    FROM lines JOIN days ON day BETWEEN order_date AND coalesce(ship_date, DATE '9999-01-01')
)
SELECT known.category, days.day,
    count(*) FILTER (order_date = days.day) AS ordered_lines,
    count(*) FILTER (ship_date = days.day) AS shipped_lines,
    count(*) FILTER (is_open) AS open_lines,
    count(*) FILTER (is_overdue) AS overdue_lines,
    coalesce(sum(amount) FILTER (is_open), 0)::DOUBLE AS open_sales,
    coalesce(sum(amount) FILTER (is_overdue), 0)::DOUBLE AS overdue_sales
FROM (SELECT DISTINCT category FROM lines) known
JOIN days ON true
LEFT JOIN touched ON touched.category IS NOT DISTINCT FROM known.category AND touched.day = days.day
GROUP BY ALL
