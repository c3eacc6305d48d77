-- uses: enrollment_panel, model_ready_panel, directory_status
WITH observed (field, field_value) AS (
    SELECT 'finance_year', survey_year::VARCHAR FROM finance_filings
    UNION ALL SELECT 'enrollment_year', survey_year::VARCHAR FROM enrollment_panel
    UNION ALL SELECT 'reported_field_count', reported_field_count::VARCHAR FROM model_ready_panel
    UNION ALL SELECT 'closed_by_2024', closed_by_2024::VARCHAR FROM directory_status
)
SELECT field, field_value, count(*) AS row_count FROM observed GROUP BY ALL
