-- uses: exit_years
SELECT DISTINCT unitid, survey_year AS as_of_year, exit_year
FROM finance_filings
JOIN exit_years USING (unitid)
WHERE exit_year IS NULL OR exit_year > survey_year
