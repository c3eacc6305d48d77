-- uses: at_risk_cohorts, group_folds
WITH fits AS (
    SELECT fit, unnest([0, 1]) AS label FROM (SELECT unnest(['0', '1', '2', '3', '4', 'all']) AS fit)
),
members AS (
    SELECT
        closed_within_horizon AS own_label,
        unnest(list_filter(['0', '1', '2', '3', '4', 'all'], lambda f: f != fold::VARCHAR)) AS fit
    FROM group_folds
    JOIN at_risk_cohorts USING (unitid, as_of_year)
)
SELECT
    fit,
    label AS closed_within_horizon,
    count(own_label) AS train_rows,
    count(*) FILTER (own_label = label) AS class_rows,
    train_rows / nullif(2 * class_rows, 0) AS tree_weight,
    if(label = 0, 1, train_rows / greatest(class_rows, 1) - 1) AS network_weight
FROM fits
LEFT JOIN members USING (fit)
GROUP BY fit, label
