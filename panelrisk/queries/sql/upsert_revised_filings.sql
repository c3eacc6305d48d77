-- uses: typed_filings
SELECT
    unitid, survey_year, line_id,
    count(DISTINCT line_id) OVER (PARTITION BY unitid, survey_year) AS versions,
    COLUMNS('^f2[abdhi]\d')
FROM typed_filings
WHERE unitid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY unitid, survey_year ORDER BY received_at DESC, line_id DESC
) = 1
