-- uses: at_risk_cohorts, enrollment_windows
SELECT
    unitid, as_of_year,
    last_total AS total_enrollment__last,
    last_undergrad AS undergrad_enrollment__last,
    slope AS total_enrollment__slope,
    pct_change AS total_enrollment__pct3,
    last_undergrad / nullif(last_total, 0) AS undergrad_share__last
FROM at_risk_cohorts
LEFT JOIN enrollment_windows USING (unitid, as_of_year)
