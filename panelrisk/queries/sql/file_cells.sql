-- Every cell of the listed files, unquoted. A header has no line_id.
WITH raw AS (
    SELECT file_name, NULL::BIGINT AS line_id, header_bytes AS bytes FROM survey_files
    UNION ALL SELECT file_name, line_id, line_bytes FROM survey_lines
),
lines AS (
    SELECT
        file_name, line_id,
        CASE text_encoding
            WHEN 'UTF-8' THEN decode(bytes)
            ELSE array_to_string(
                [chr(('0x' || pair)::INT) FOR pair IN regexp_extract_all(hex(bytes), '..')], ''
            )
        END AS line
    FROM raw
    JOIN survey_files USING (file_name)
    WHERE octet_length(bytes) > 0
),
split AS (
    SELECT
        file_name, line_id,
        regexp_extract_all(
            ',' || if(line_id IS NULL, ltrim(line, chr(65279)), line), ',("(?:[^"]|"")*"|[^,]*)', 1
        ) AS cells
    FROM lines
)
SELECT file_name, line_id, column_no, if(c LIKE '"%"', replace(c[2:-2], '""', '"'), c) AS cell
FROM (SELECT *, unnest(cells) AS c, generate_subscripts(cells, 1)::INT AS column_no FROM split)
