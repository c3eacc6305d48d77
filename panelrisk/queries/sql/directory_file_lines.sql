-- uses: named_cells
SELECT
    line_id,
    survey_year,
    max(as_bigint) FILTER (c = 'unitid') AS unitid,
    max(as_text) FILTER (c = 'instnm') AS instnm,
    max(as_text) FILTER (c = 'stabbr') AS stabbr,
    max(as_int) FILTER (c = 'control') AS control,
    max(as_int) FILTER (c = 'sector') AS sector,
    max(as_text) FILTER (c = 'closedat') AS closedat,
    max(as_int) FILTER (c = 'cyactive') AS cyactive,
    max(as_int) FILTER (c = 'deathyr') AS deathyr,
    max(as_text) FILTER (c = 'act') AS act
FROM named_cells
WHERE survey = 'directory'
GROUP BY line_id, survey_year
