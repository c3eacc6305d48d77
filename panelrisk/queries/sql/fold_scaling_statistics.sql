-- uses: feature_cells, group_folds
WITH training AS (
    SELECT unnest(list_filter([0, 1, 2, 3, 4], lambda f: f != own.fold)) AS fold, feature, x
    FROM feature_cells
    JOIN group_folds AS own USING (unitid, as_of_year)
),
filled AS (
    SELECT *, median(x) OVER (PARTITION BY fold, feature) AS middle, coalesce(x, middle) AS y
    FROM training
)
SELECT
    fold, feature,
    count(filled.fold) - count(x) AS missing_rows,
    max(middle) AS median_value,
    coalesce(avg(y), 0) AS mean_value,
    if(min(y) < max(y), stddev_pop(y), 1) AS scale_value
FROM (SELECT unnest([0, 1, 2, 3, 4]) AS fold, feature FROM feature_catalog)
LEFT JOIN filled USING (fold, feature)
GROUP BY fold, feature
