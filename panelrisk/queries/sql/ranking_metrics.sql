-- uses: rated_cases
-- The AUC is taken from the rank sum of the positives.
WITH cases AS (SELECT *, unnest([as_of_year::VARCHAR, 'all']) AS cohort FROM rated_cases),
placed AS (
    SELECT
        *,
        (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
        avg(outcome::INT) OVER (PARTITION BY cohort ORDER BY score DESC) AS hit_rate
    FROM cases
    WINDOW rising AS (PARTITION BY cohort ORDER BY score)
)
SELECT
    cohort,
    count(outcome) AS n,
    count(*) FILTER (outcome) AS positives,
    (avg(mid_rank) FILTER (outcome) - (positives + 1) / 2) / nullif(n - positives, 0) AS auc,
    avg(hit_rate) FILTER (outcome) AS average_precision
FROM placed
FULL JOIN (SELECT 'all' AS cohort) USING (cohort)
GROUP BY cohort
