-- uses: at_risk_cohorts, model_ready_panel
WITH cells AS (
    UNPIVOT model_ready_panel
    ON f2d01, f2d16, f2a02, f2a03, total_expenses, change_in_net_assets, expendable_net_assets,
        endowment_eoy, operating_margin, expenses_to_revenue, assets_to_liabilities,
        reported_field_count
    INTO NAME m VALUE v
),
in_view AS (
    SELECT cells.*, as_of_year, survey_year - as_of_year AS x
    FROM cells
    JOIN at_risk_cohorts USING (unitid)
    WHERE x BETWEEN -2 AND 0
),
windows AS (
    SELECT
        unitid, as_of_year, m,
        last(v ORDER BY survey_year, line_id) AS newest,
        first(v ORDER BY survey_year, line_id) AS oldest,
        avg(v) AS mean,
        if(min(v) = max(v), 0, count(*) * sum(x * v) - sum(x) * sum(v))
            / nullif(count(*) * sum(x * x) - sum(x) * sum(x), 0) AS slope,
        if(count(*) > 1, (newest - oldest) / nullif(abs(oldest), 0), NULL) AS pct,
        sign(newest) * ln(1 + abs(newest)) AS logged
    FROM in_view
    GROUP BY unitid, as_of_year, m
)
SELECT
    unitid, as_of_year,
    max(newest) FILTER (m = 'f2d01') AS f2d01__last,
    max(newest) FILTER (m = 'f2d16') AS f2d16__last,
    max(newest) FILTER (m = 'f2a02') AS f2a02__last,
    max(newest) FILTER (m = 'f2a03') AS f2a03__last,
    max(newest) FILTER (m = 'total_expenses') AS total_expenses__last,
    max(newest) FILTER (m = 'change_in_net_assets') AS change_in_net_assets__last,
    max(newest) FILTER (m = 'expendable_net_assets') AS expendable_net_assets__last,
    max(newest) FILTER (m = 'endowment_eoy') AS endowment_eoy__last,
    max(newest) FILTER (m = 'operating_margin') AS operating_margin__last,
    max(newest) FILTER (m = 'expenses_to_revenue') AS expenses_to_revenue__last,
    max(newest) FILTER (m = 'assets_to_liabilities') AS assets_to_liabilities__last,
    max(mean) FILTER (m = 'operating_margin') AS operating_margin__mean3,
    max(mean) FILTER (m = 'expenses_to_revenue') AS expenses_to_revenue__mean3,
    max(mean) FILTER (m = 'assets_to_liabilities') AS assets_to_liabilities__mean3,
    max(mean) FILTER (m = 'reported_field_count') AS reported_field_count__mean3,
    max(slope) FILTER (m = 'f2d16') AS f2d16__slope,
    max(slope) FILTER (m = 'total_expenses') AS total_expenses__slope,
    max(slope) FILTER (m = 'expendable_net_assets') AS expendable_net_assets__slope,
    max(pct) FILTER (m = 'f2d16') AS f2d16__pct3,
    max(pct) FILTER (m = 'total_expenses') AS total_expenses__pct3,
    max(pct) FILTER (m = 'expendable_net_assets') AS expendable_net_assets__pct3,
    max(logged) FILTER (m = 'f2d16') AS log_f2d16,
    max(logged) FILTER (m = 'f2a02') AS log_f2a02,
    max(logged) FILTER (m = 'f2a03') AS log_f2a03,
    max(logged) FILTER (m = 'total_expenses') AS log_total_expenses,
    max(logged) FILTER (m = 'expendable_net_assets') AS log_expendable_net_assets,
    max(logged) FILTER (m = 'endowment_eoy') AS log_endowment_eoy,
    f2d01__last / nullif(f2d16__last, 0) AS tuition_dependence
FROM windows
GROUP BY unitid, as_of_year
