WITH lines AS (
    SELECT *, if(isfinite(efytotlt), efytotlt, NULL) AS heads
    FROM enrollment_counts
    WHERE unitid IS NOT NULL AND effylev IN (1, 2, 4)
)
SELECT
    unitid, survey_year,
    any_value(heads ORDER BY line_id) FILTER (effylev = 1) AS total_enrollment,
    any_value(heads ORDER BY line_id) FILTER (effylev = 2) AS undergrad_enrollment,
    any_value(heads ORDER BY line_id) FILTER (effylev = 4) AS grad_enrollment,
    first(xeytotlt ORDER BY heads IS NULL, line_id) FILTER (effylev = 1) AS xeytotlt_total
FROM lines
GROUP BY unitid, survey_year
HAVING count(heads) > 0
