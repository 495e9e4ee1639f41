SELECT
    table_name,
    file_name,
    coalesce(array_to_string(list_filter(expected, lambda name: name NOT IN names), ','), '')
        AS missing_columns,
    coalesce(array_to_string(list_filter(names, lambda name: name NOT IN expected), ','), '')
        AS extra_columns,
    data_lines,
    list_has_all(names, expected) AS loadable
FROM (
    SELECT
        table_name, file_name, expected,
        coalesce(any_value(fields) FILTER (line_no = 1), []) AS names,
        count(*) FILTER (line_no != 1 AND line_text != '') AS data_lines
    FROM ${branch_lines}
    GROUP BY ALL
)
