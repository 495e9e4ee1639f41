WITH cells AS (
    SELECT
        prd_id, is_new, unnest(range(6)) AS place,
        unnest(['prd_key', 'prd_nm', 'prd_cost', 'prd_line', 'prd_start_dt', 'prd_end_dt']) AS name,
        unnest([
            prd_key, prd_nm, if(NOT isnan(prd_cost) AND prd_cost != 0, prd_cost, 0)::VARCHAR,
            prd_line, prd_start_dt, prd_end_dt
        ]) AS cell
    FROM (SELECT *, false AS is_new FROM prd_info UNION ALL SELECT *, true FROM prd_info_next)
    WHERE prd_id IS NOT NULL
), sides AS (
    SELECT prd_id, place, name, bool_or(NOT is_new) AS in_old, bool_or(is_new) AS in_new
    FROM (SELECT *, CASE WHEN cell NOT IN ${null_tokens} THEN cell END AS value FROM cells)
    GROUP BY prd_id, place, name, value
), differing AS (
    SELECT DISTINCT prd_id, place, name FROM sides WHERE in_old != in_new
)
SELECT
    prd_id,
    CASE WHEN prd_id NOT IN (SELECT prd_id FROM sides WHERE in_old) THEN 'added'
        WHEN prd_id NOT IN (SELECT prd_id FROM sides WHERE in_new) THEN 'removed'
        ELSE 'changed' END AS change,
    CASE WHEN prd_id IN (SELECT prd_id FROM sides WHERE in_old)
        AND prd_id IN (SELECT prd_id FROM sides WHERE in_new)
        THEN string_agg(name, ',' ORDER BY place) END AS changed_columns
FROM differing
GROUP BY prd_id
