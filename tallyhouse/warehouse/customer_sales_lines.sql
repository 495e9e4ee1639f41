SELECT customer_id, sales.* EXCLUDE (customer_id), first_name, last_name, country
FROM ${fact_sales} sales JOIN ${dim_customers} customers USING (customer_id)
