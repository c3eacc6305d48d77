-- uses: at_risk_cohorts
SELECT
    as_of_year,
    count(*) AS members,
    count(*) FILTER (closed_within_horizon = 1) AS positives,
    count(*) FILTER (sector IN (2, 5, 8)) AS strict_members,
    count(*) FILTER (sector IN (2, 5, 8) AND closed_within_horizon = 1) AS strict_positives,
    (positives - strict_positives) / nullif(positives, 0) AS positives_lost_share
FROM at_risk_cohorts
LEFT JOIN directory_current USING (unitid)
WHERE as_of_year < 2024
GROUP BY as_of_year
