-- The product view once the next extract has taken the place of the product feed.
WITH prd_info AS (SELECT * FROM prd_info_next)
SELECT * FROM ${sales_by_product}
