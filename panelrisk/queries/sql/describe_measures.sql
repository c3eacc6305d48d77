-- uses: model_ready_panel
WITH measures AS (
    SELECT unnest([
        'total_expenses', 'change_in_net_assets', 'expendable_net_assets',
        'assets_to_liabilities', 'operating_margin', 'expenses_to_revenue'
    ]) AS measure
),
cells AS (
    UNPIVOT model_ready_panel
    ON total_expenses, change_in_net_assets, expendable_net_assets,
        assets_to_liabilities, operating_margin, expenses_to_revenue
    INTO NAME measure VALUE x
)
SELECT
    measure,
    count(x) AS n,
    avg(x) AS mean_value,
    stddev_samp(x) AS std_value,
    min(x) AS min_value,
    quantile_cont(x, 0.25) AS p25,
    quantile_cont(x, 0.5) AS p50,
    quantile_cont(x, 0.75) AS p75,
    max(x) AS max_value
FROM measures
LEFT JOIN cells USING (measure)
GROUP BY measure
