WITH contents AS (SELECT * FROM ${basket_contents}),
pairs AS (
    SELECT order_number, a.product_key AS product_1, b.product_key AS product_2
    FROM contents a JOIN contents b USING (order_number)
    WHERE a.product_key < b.product_key
    QUALIFY count(*) OVER (PARTITION BY product_1, product_2) >= 5
), threes AS (
    SELECT pairs.*, product_key AS product_3
    FROM pairs JOIN contents USING (order_number)
    WHERE product_2 < product_key
    QUALIFY count(*) OVER (PARTITION BY product_1, product_2, product_3) >= 5
), fours AS (
    SELECT threes.*, product_key AS product_4
    FROM threes JOIN contents USING (order_number)
    WHERE product_3 < product_key
)
SELECT product_1, product_2, product_3, product_4, count(*) AS order_count
FROM (SELECT * FROM threes UNION ALL BY NAME SELECT * FROM fours)
GROUP BY ALL
HAVING count(*) >= 5
