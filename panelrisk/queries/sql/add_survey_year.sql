-- uses: exit_years
WITH earlier AS (
    SELECT unitid, max(survey_year) AS previous_last_year
    FROM finance_filings
    WHERE survey_year < 2024
    GROUP BY unitid
)
SELECT
    unitid, previous_last_year,
    CASE
        WHEN previous_last_year IS NULL THEN NULL
        WHEN exit_source IN ('dated', 'open') THEN exit_year
        ELSE previous_last_year + 1
    END AS previous_exit_year,
    last_year, exit_year,
    CASE
        WHEN previous_last_year IS NULL THEN 'inserted'
        WHEN previous_last_year != last_year THEN 'updated'
        ELSE 'unchanged'
    END AS change_kind
FROM exit_years
LEFT JOIN earlier USING (unitid)
