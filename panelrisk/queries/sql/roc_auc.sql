-- uses: ranking_metrics
SELECT cohort, positives, n - positives AS negatives, auc FROM ranking_metrics
