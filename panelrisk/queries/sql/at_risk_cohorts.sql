-- uses: at_risk_in_any_year
SELECT
    *,
    if(as_of_year = 2024, NULL, (exit_year <= as_of_year + 5) IS TRUE)::INT AS closed_within_horizon
FROM at_risk_in_any_year
WHERE as_of_year IN (2016, 2017, 2018, 2019, 2024)
