SELECT table_name, file_name, line_no, reason, line_text
FROM ${judged_branch_lines}
WHERE reason IS NOT NULL
