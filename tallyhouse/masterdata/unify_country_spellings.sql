WITH spellings AS (
    SELECT CASE WHEN cntry = 'NA' OR cntry NOT IN ${null_tokens} THEN cntry END AS spelling,
        count(*) AS row_count
    FROM loc_a101 GROUP BY 1
),
register AS (
    SELECT CASE WHEN code = 'NA' OR code NOT IN ${null_tokens} THEN code END AS code, name
    FROM country_codes WHERE name NOT IN ${null_tokens}
),
judged AS (
    SELECT spelling, row_count, form, count(DISTINCT name) AS names, min(name) AS name
    FROM (SELECT *, nullif(upper(trim(spelling, ' ')), '') AS form FROM spellings)
    LEFT JOIN register ON form IN (upper(trim(code, ' ')), upper(trim(name, ' ')))
    GROUP BY ALL
)
SELECT spelling, if(names = 1, name, form) AS country,
    CASE WHEN form IS NULL THEN 'missing' WHEN names = 0 THEN 'unknown'
        WHEN names = 1 THEN 'matched' ELSE 'ambiguous' END AS status,
    row_count
FROM judged
