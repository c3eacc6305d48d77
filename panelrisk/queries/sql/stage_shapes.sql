-- uses: enrollment_panel, labeled_panel, training_matrix, inference_matrix
WITH stage_rows (stage, unitid, period) AS (
    SELECT 'finance_filings', unitid, survey_year FROM finance_filings
    UNION ALL SELECT 'enrollment_panel', unitid, survey_year FROM enrollment_panel
    UNION ALL SELECT 'model_ready_panel', unitid, survey_year FROM model_ready_panel
    UNION ALL SELECT 'labeled_panel', unitid, survey_year FROM labeled_panel
    UNION ALL SELECT 'training_matrix', unitid, as_of_year FROM training_matrix
    UNION ALL SELECT 'inference_matrix', unitid, as_of_year FROM inference_matrix
),
stages AS (
    SELECT unnest([
        'finance_filings', 'enrollment_panel', 'model_ready_panel', 'labeled_panel',
        'training_matrix', 'inference_matrix'
    ]) AS stage
)
SELECT
    stage,
    count(period) AS row_count,
    count(DISTINCT unitid) AS institutions,
    min(period) AS first_year,
    max(period) AS last_year
FROM stages
LEFT JOIN stage_rows USING (stage)
GROUP BY stage
