-- uses: enrollment_panel
-- Three-year statistics for every year in whose window the institution has headcounts.
WITH spread AS (
    SELECT *, if(total_enrollment IS NULL, NULL, survey_year - as_of_year) AS x
    FROM (SELECT *, survey_year + unnest([0, 1, 2]) AS as_of_year FROM enrollment_panel)
)
SELECT
    unitid, as_of_year,
    count(total_enrollment)::INT AS points,
    any_value(total_enrollment ORDER BY survey_year) AS first_total,
    any_value(total_enrollment ORDER BY survey_year DESC) AS last_total,
    any_value(undergrad_enrollment ORDER BY survey_year DESC) AS last_undergrad,
    avg(total_enrollment) AS mean_total,
    (points * sum(x * total_enrollment) - sum(x) * sum(total_enrollment))
        / nullif(points * sum(x * x) - sum(x) * sum(x), 0) AS slope,
    if(points > 1, (last_total - first_total) / nullif(abs(first_total), 0), NULL) AS pct_change
FROM spread
GROUP BY unitid, as_of_year
