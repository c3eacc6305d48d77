-- uses: finance_file_lines
SELECT * EXCLUDE (line_id) FROM finance_file_lines
