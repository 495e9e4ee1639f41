WITH RECURSIVE links AS (
    SELECT *, weight / sum(weight) OVER (PARTITION BY sender) AS part
    FROM (
        SELECT
            unnest([product_a, product_b]) AS sender, unnest([product_b, product_a]) AS receiver,
            pair_orders AS weight
        FROM ${bought_together}
    )
), scores(iteration, product_key, neighbours, products, score) AS (
    SELECT 0, sender, count(*), count(*) OVER (), 1 / count(*) OVER () FROM links GROUP BY sender
    UNION ALL
    SELECT iteration + 1, receiver, count(*), products, 0.15 / products + 0.85 * sum(score * part)
    FROM scores JOIN links ON product_key = sender
    WHERE iteration < 20
    GROUP BY iteration, receiver, products
)
SELECT product_key, neighbours, score FROM scores WHERE iteration = 20
