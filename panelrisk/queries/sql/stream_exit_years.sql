-- uses: exit_years, typed_filings
WITH revenues AS (
    SELECT DISTINCT ON (unitid) unitid, f2d16 AS last_revenue, survey_year AS revenue_year
    FROM typed_filings
    WHERE f2d16 IS NOT NULL
    ORDER BY unitid, survey_year DESC, line_id DESC
)
SELECT * FROM exit_years LEFT JOIN revenues USING (unitid)
