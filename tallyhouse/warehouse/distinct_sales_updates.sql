-- Sales updates in the columns of the fact table, each delivery once.
WITH sales_details AS (SELECT DISTINCT * FROM sales_updates)
SELECT * FROM ${fact_sales}
