-- Two names are within one edit if cutting at most one character from each, at one place, makes
-- them equal. The built-in edit distance counts bytes, not code points.
WITH people AS (
    SELECT customer_id, birth_date, lower(first_name || ' ' || last_name) AS name
    FROM ${customer_master}
    WHERE first_name != '' AND last_name != ''
)
SELECT
    a.customer_id AS customer_id_a, b.customer_id AS customer_id_b, birth_date,
    (a.name != b.name)::INT AS edits
FROM people a JOIN people b USING (birth_date)
WHERE a.customer_id < b.customer_id
    AND abs(length(a.name) - length(b.name)) <= 1
    AND list_bool_or(list_transform(
        range(least(length(a.name), length(b.name)) + 1),
        lambda kept: left(a.name, kept) = left(b.name, kept) AND (
            substr(a.name, kept + 2) IN (substr(b.name, kept + 1), substr(b.name, kept + 2))
            OR substr(a.name, kept + 1) = substr(b.name, kept + 2)
        )
    ))
