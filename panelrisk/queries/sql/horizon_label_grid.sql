-- uses: at_risk_in_any_year
WITH grid AS (
    SELECT as_of_year::INT AS as_of_year, unnest([1, 2, 3, 4, 5]) AS horizon
    FROM range(2014, 2025) AS years (as_of_year)
)
SELECT
    as_of_year, horizon,
    count(unitid) AS cohort_size,
    as_of_year + horizon <= 2024 AS observed,
    if(observed, count(*) FILTER (exit_year <= as_of_year + horizon), NULL) AS positives,
    positives / nullif(cohort_size, 0) AS positive_rate
FROM grid
LEFT JOIN at_risk_in_any_year USING (as_of_year)
GROUP BY as_of_year, horizon
