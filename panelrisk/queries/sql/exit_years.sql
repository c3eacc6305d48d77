-- uses: directory_status, excluded_institutions
WITH filers AS (
    SELECT unitid, max(survey_year) AS last_year
    FROM finance_filings
    ANTI JOIN excluded_institutions USING (unitid)
    WHERE unitid IS NOT NULL
    GROUP BY unitid
)
SELECT
    unitid, last_year,
    coalesce(year(closed_date), if(closed_by_2024 IS FALSE, NULL, last_year + 1))::INT AS exit_year,
    CASE
        WHEN closed_date IS NOT NULL THEN 'dated'
        WHEN closed_by_2024 THEN 'flagged'
        WHEN closed_by_2024 IS NULL THEN 'silent'
        ELSE 'open'
    END AS exit_source
FROM filers
LEFT JOIN directory_status USING (unitid)
