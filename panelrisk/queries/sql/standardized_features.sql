-- uses: feature_cells, group_folds, fold_scaling_statistics
SELECT
    unitid, as_of_year, feature, fold,
    x IS NULL AS was_missing,
    if(median_value IS NULL, 0, (coalesce(x, median_value) - mean_value) / scale_value) AS z
FROM feature_cells
JOIN group_folds USING (unitid, as_of_year)
JOIN fold_scaling_statistics USING (fold, feature)
