-- Sales paired with customer rows and added up per id, name and country.
SELECT
    customer_id, first_name, last_name, country,
    count(order_number) AS order_count, sum(amount) AS total
FROM ${decimal_sales} sales JOIN ${dim_customers} customers USING (customer_id)
GROUP BY ALL
