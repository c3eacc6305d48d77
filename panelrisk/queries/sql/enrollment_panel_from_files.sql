-- uses: enrollment_file_lines
SELECT
    unitid, survey_year,
    any_value(efytotlt ORDER BY line_id) FILTER (effylev = 1) AS total_enrollment,
    any_value(efytotlt ORDER BY line_id) FILTER (effylev = 2) AS undergrad_enrollment,
    any_value(efytotlt ORDER BY line_id) FILTER (effylev = 4) AS grad_enrollment,
    first(xeytotlt ORDER BY efytotlt IS NULL, line_id) FILTER (effylev = 1) AS xeytotlt_total
FROM enrollment_file_lines
WHERE unitid IS NOT NULL AND effylev IN (1, 2, 4)
GROUP BY unitid, survey_year
HAVING count(efytotlt) > 0
