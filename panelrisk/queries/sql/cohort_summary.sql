-- uses: at_risk_cohorts
WITH members AS (
    SELECT *, unnest([as_of_year::VARCHAR, 'all']) AS cohort
    FROM at_risk_cohorts
    WHERE as_of_year < 2024
)
SELECT
    cohort,
    count(unitid) AS row_count,
    count(DISTINCT unitid) AS institutions,
    count(*) FILTER (closed_within_horizon = 1) AS positives,
    avg(closed_within_horizon) AS positive_rate
FROM (SELECT unnest(['2016', '2017', '2018', '2019', 'all']) AS cohort)
LEFT JOIN members USING (cohort)
GROUP BY cohort
