-- uses: directory_status
SELECT
    unitid,
    status.closed_by_2024 IS NOT NULL AS in_hd2024,
    status.closed_by_2024 IS NOT FALSE AS closed_by_2024,
    count(DISTINCT survey_year) AS n_years,
    max(survey_year) AS last_year
FROM finance_filings
LEFT JOIN directory_status AS status USING (unitid)
WHERE unitid IS NOT NULL
GROUP BY ALL
