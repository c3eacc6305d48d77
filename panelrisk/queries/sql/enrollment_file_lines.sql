-- uses: named_cells
SELECT
    line_id,
    max(as_bigint) FILTER (c = 'unitid') AS unitid,
    survey_year,
    max(as_int) FILTER (c = 'effylev') AS effylev,
    max(as_number) FILTER (c = 'efytotlt') AS efytotlt,
    max(as_text) FILTER (c = 'xeytotlt') AS xeytotlt
FROM named_cells
WHERE survey = 'enrollment'
GROUP BY line_id, survey_year
