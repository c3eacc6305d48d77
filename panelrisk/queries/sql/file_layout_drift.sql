-- uses: file_cells
WITH headers AS (
    SELECT
        file_name, survey, column_no,
        lower(trim(cell, ' ')) AS column_name,
        cell != trim(cell, ' ') AS is_padded
    FROM file_cells
    JOIN survey_files USING (file_name)
    WHERE line_id IS NULL
),
sizes AS (SELECT file_name, count(DISTINCT line_id) AS line_count FROM file_cells GROUP BY ALL),
filled AS (
    SELECT file_name, column_no, count(line_id) AS cells FROM file_cells WHERE cell != '' GROUP BY ALL
)
SELECT
    file_name, survey, survey_year, column_name, column_no,
    is_padded IS TRUE AS padded,
    line_count,
    coalesce(cells, 0) AS filled_cells
FROM survey_files
JOIN (SELECT DISTINCT survey, column_name FROM headers) USING (survey)
JOIN sizes USING (file_name)
LEFT JOIN headers USING (file_name, survey, column_name)
LEFT JOIN filled USING (file_name, column_no)
