-- uses: enrollment_panel
WITH lines AS (
    SELECT
        survey_year,
        count(*) AS raw_rows,
        count(*) - count(unitid) AS null_unitids,
        count(unitid) FILTER (effylev IN (1, 2, 4)) AS kept_rows
    FROM enrollment_counts
    GROUP BY survey_year
)
SELECT
    survey_year, raw_rows, null_unitids, kept_rows,
    count(unitid) AS panel_rows,
    count(total_enrollment) AS with_total,
    count(undergrad_enrollment) AS with_undergrad,
    count(grad_enrollment) AS with_grad
FROM lines
LEFT JOIN enrollment_panel USING (survey_year)
GROUP BY ALL
