-- uses: typed_filings
SELECT line_id, unitid, survey_year, COLUMNS('^f2[abdhi]\d'), junk_cells
FROM typed_filings
