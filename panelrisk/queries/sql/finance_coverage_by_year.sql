WITH cells AS (
    SELECT
        unitid, survey_year, column_name,
        coalesce(trim(cell, ' '), '') = '' AS is_blank,
        regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(TRY_CAST(cell AS DOUBLE)) AS is_number
    FROM finance_filings
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('^f2[abdhi]\d')))
),
tallies AS (
    SELECT
        survey_year, column_name,
        count(*) AS row_count,
        count(*) - count(unitid) AS null_unitids,
        count(*) FILTER (is_number) AS numbers,
        count(*) FILTER (is_blank) AS blanks,
        row_count - numbers - blanks AS junk
    FROM cells
    GROUP BY survey_year, column_name
)
SELECT *, (count(*) FILTER (numbers > 0) OVER (PARTITION BY survey_year))::INT AS columns_with_data
FROM tallies
