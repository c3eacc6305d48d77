-- uses: merged_directory
SELECT
    as_of_year,
    row_number() OVER (PARTITION BY as_of_year ORDER BY score DESC, unitid) AS risk_rank,
    unitid, score, instnm, stabbr
FROM outside_ratings
LEFT JOIN merged_directory USING (unitid)
WHERE isfinite(score) AND score BETWEEN 0 AND 1
