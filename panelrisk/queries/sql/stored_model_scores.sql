-- uses: at_risk_cohorts, feature_cells
WITH RECURSIVE walk AS (
    SELECT
        unitid, as_of_year,
        unnest((SELECT list(DISTINCT tree_no) FROM model_nodes)) AS tree_no,
        1::BIGINT AS node_no
    FROM at_risk_cohorts
    UNION ALL
    SELECT
        unitid, as_of_year, tree_no,
        2 * node_no + if(coalesce(x <= threshold, null_goes_left), 0, 1)
    FROM walk
    JOIN model_nodes USING (tree_no, node_no)
    JOIN feature_cells USING (unitid, as_of_year, feature)
    WHERE NOT is_leaf
)
SELECT
    unitid, as_of_year,
    list_sum(list(leaf_value ORDER BY tree_no)) AS margin,
    1 / (1 + exp(-margin)) AS raw_score
FROM walk
JOIN model_nodes USING (tree_no, node_no)
WHERE is_leaf
GROUP BY unitid, as_of_year
