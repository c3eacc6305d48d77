-- uses: training_matrix, merged_directory
SELECT
    row_number() OVER (ORDER BY score DESC, unitid) AS risk_rank,
    unitid, instnm, stabbr,
    score AS risk_score,
    CASE
        WHEN score <= 0.25 THEN 'low'
        WHEN score <= 0.5 THEN 'medium'
        WHEN score <= 0.75 THEN 'high'
        ELSE 'very high'
    END AS risk_band,
    closed_within_horizon = 1 AS actual_closed_by_2024,
    operating_margin__last AS operating_margin,
    f2d16__pct3 AS revenue_3y_pct,
    total_enrollment__pct3 AS enrollment_3y_pct,
    tuition_dependence, endowment_per_student
FROM training_matrix
JOIN outside_ratings USING (unitid, as_of_year)
LEFT JOIN merged_directory USING (unitid)
WHERE as_of_year = 2019 AND isfinite(score) AND score BETWEEN 0 AND 1
