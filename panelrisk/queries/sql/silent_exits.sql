-- uses: enrollment_panel
WITH filers AS (
    SELECT unitid, min(survey_year) AS first_year, max(survey_year) AS last_year
    FROM finance_filings
    ANTI JOIN directory_current USING (unitid)
    WHERE unitid IS NOT NULL
    GROUP BY unitid
),
sizes AS (
    SELECT unitid, any_value(total_enrollment ORDER BY survey_year DESC) AS last_enrollment
    FROM enrollment_panel
    GROUP BY unitid
)
SELECT
    filers.*,
    last_year + 1 AS exit_year,
    older.unitid IS NOT NULL AS in_prior,
    instnm, stabbr, last_enrollment
FROM filers
LEFT JOIN directory_prior AS older ON older.unitid = filers.unitid
LEFT JOIN sizes ON sizes.unitid = filers.unitid
