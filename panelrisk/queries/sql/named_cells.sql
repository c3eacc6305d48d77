-- uses: file_cells
-- The data cells under their header's name, as text, as a number and as a whole number.
SELECT
    file_name, survey, survey_year, body.line_id,
    lower(trim(head.cell, ' ')) AS c,
    nullif(body.cell, '') AS as_text,
    CASE
        WHEN regexp_full_match(as_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(TRY_CAST(as_text AS DOUBLE))
        THEN TRY_CAST(as_text AS DOUBLE)
    END AS as_number,
    CASE
        WHEN as_number % 1 = 0 AND TRY_CAST(as_text AS DECIMAL(38, 10)) % 1 = 0
        THEN TRY_CAST(as_text AS BIGINT)
    END AS as_bigint,
    TRY_CAST(as_bigint AS INT) AS as_int
FROM file_cells AS body
JOIN file_cells AS head USING (file_name, column_no)
JOIN survey_files USING (file_name)
WHERE head.line_id IS NULL AND body.line_id IS NOT NULL
