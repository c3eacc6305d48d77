-- uses: stream_model_ready_panel
SELECT
    date_trunc('month', make_timestamp(epoch_us(received_at)))::DATE AS received_month,
    filings.survey_year,
    count(*) AS row_count,
    count(*) - count(filings.unitid) AS null_unitids,
    count(*) FILTER (all_fields_reported) AS complete_rows,
    avg(reported_field_count) AS mean_reported_fields
FROM finance_filings AS filings
LEFT JOIN stream_model_ready_panel USING (line_id)
GROUP BY ALL
