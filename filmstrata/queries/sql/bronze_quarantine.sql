SELECT source_file, line_no, line_text, bad_lines, good_lines
FROM judged_lines
WHERE document IS NULL
