SELECT
    unitid,
    nullif(any_value(instnm), '') AS instnm,
    nullif(any_value(stabbr), '') AS stabbr,
    count(*) AS panel_rows,
    max(survey_year) AS last_year
FROM finance_filings
LEFT JOIN directory_current USING (unitid)
WHERE unitid IS NOT NULL
GROUP BY unitid
