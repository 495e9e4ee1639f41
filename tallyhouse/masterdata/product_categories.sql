SELECT product_key, min(category) AS category FROM ${dim_products} GROUP BY product_key
