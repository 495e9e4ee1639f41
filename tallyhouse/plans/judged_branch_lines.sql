-- Every data line with its cells, in the order of the feed's columns, and why it is rejected.
WITH lines AS (SELECT * FROM ${branch_lines}),
bound AS (
    SELECT
        line.*,
        header.fields AS names,
        list_transform(line.expected, lambda name: line.fields[list_position(header.fields, name)])
            AS delivered,
        (SELECT list(token) FROM ${null_tokens} listed(token)) AS tokens
    FROM lines line
    LEFT JOIN (SELECT * FROM lines WHERE line_no = 1) header USING (table_name, file_name)
    WHERE line.line_no != 1 AND line.line_text != ''
), valued AS (
    SELECT *, list_transform(delivered, lambda cell: if(cell IN tokens, NULL, cell)) AS cells
    FROM bound
)
SELECT
    table_name, file_name, line_no, line_text, cells,
    CASE
        WHEN names IS NULL OR NOT list_has_all(names, expected) THEN 'header'
        WHEN fields IS NULL THEN 'quoting'
        WHEN len(fields) > len(names) THEN 'extra_fields'
        WHEN table_name = 'sales_csv' AND NOT (
            regexp_full_match(cells[3], '-?\d{1,18}(\.0+)?')
            AND regexp_full_match(cells[7], '-?\d{1,18}(\.\d+)?')
            AND regexp_full_match(cells[8], '-?\d{1,18}(\.0+)?')
            AND regexp_full_match(cells[9], '-?\d{1,18}(\.\d+)?')
        ) THEN 'number'
        WHEN table_name = 'sales_csv' THEN NULL
        WHEN NOT regexp_full_match(cells[1], '-?\d{1,18}(\.0+)?') THEN 'number'
        WHEN cells[7] IS NULL THEN NULL
        WHEN NOT regexp_full_match(cells[7], '\d{4}-\d\d-\d\d') OR cells[7] < '0001'
            OR try_cast(cells[7] AS DATE) IS NULL THEN 'date'
    END AS reason
FROM valued
