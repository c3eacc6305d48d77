-- uses: directory_file_lines
SELECT * EXCLUDE (line_id) FROM directory_file_lines
