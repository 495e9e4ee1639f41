WITH RECURSIVE records AS (
    SELECT DISTINCT cst_id, cst_key FROM ${staged_customers} WHERE cst_id IS NOT NULL
), links AS (
    SELECT one.cst_id AS one_id, other.cst_id AS other_id
    FROM records one JOIN records other USING (cst_key)
), reach(customer_id, reached) AS (
    SELECT cst_id, cst_id FROM records
    UNION
    SELECT customer_id, other_id FROM reach JOIN links ON reached = one_id
)
SELECT customer_id, min(reached) AS group_id, count(DISTINCT reached) AS group_size
FROM reach
GROUP BY customer_id
