-- uses: at_risk_cohorts, finance_features, enrollment_features
SELECT
    finance.*,
    enrollment.* EXCLUDE (unitid, as_of_year),
    endowment_eoy__last / nullif(total_enrollment__last, 0) AS endowment_per_student,
    f2d16__last / nullif(total_enrollment__last, 0) AS revenue_per_student,
    f2d01__last / nullif(total_enrollment__last, 0) AS tuition_per_student,
    sign(total_enrollment__last) * ln(1 + abs(total_enrollment__last)) AS log_total_enrollment,
    closed_within_horizon
FROM finance_features AS finance
JOIN enrollment_features AS enrollment USING (unitid, as_of_year)
JOIN at_risk_cohorts USING (unitid, as_of_year)
