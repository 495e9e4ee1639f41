WITH feed_rows AS (
    SELECT table_name, row_no, list(value ORDER BY place) AS cells FROM ${feed_cells} GROUP BY ALL
), keys AS (
    SELECT
        table_name, if(table_name = 'loc_a101', replace(cells[1], '-', ''), cells[1]) AS key,
        count(row_no) AS key_rows, count(DISTINCT cells[2:]) AS variants
    FROM feed_rows
    GROUP BY ALL
)
SELECT
    table_name,
    sum(key_rows)::BIGINT AS row_count,
    coalesce(sum(key_rows) FILTER (key IS NULL), 0)::BIGINT AS null_key_rows,
    count(key) AS distinct_keys,
    count(key) FILTER (key_rows > 1) AS repeated_keys,
    count(key) FILTER (variants > 1) AS conflicting_keys,
    coalesce(max(key_rows) FILTER (key IS NOT NULL), 0) AS max_rows_per_key,
    null_key_rows = 0 AND repeated_keys = 0 AS key_holds
FROM keys
GROUP BY table_name
