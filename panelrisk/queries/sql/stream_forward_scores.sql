-- uses: stored_model_scores
SELECT unitid, count(*) AS window_rows, margin, raw_score
FROM stored_model_scores
JOIN finance_filings USING (unitid)
WHERE as_of_year = 2024 AND survey_year BETWEEN 2022 AND 2024
GROUP BY ALL
