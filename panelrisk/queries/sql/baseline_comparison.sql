-- uses: at_risk_cohorts, stored_model_scores
WITH cases AS (
    SELECT
        as_of_year,
        closed_within_horizon = 1 AS closed,
        unnest(['stored_model', 'outside_rater']) AS scorer,
        unnest([margin, score]) AS x
    FROM at_risk_cohorts
    JOIN stored_model_scores USING (unitid, as_of_year)
    JOIN outside_ratings USING (unitid, as_of_year)
    WHERE as_of_year < 2024 AND isfinite(score) AND score BETWEEN 0 AND 1
),
placed AS (
    SELECT
        *,
        (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
        avg(closed::INT) OVER (PARTITION BY as_of_year, scorer ORDER BY x DESC) AS hit_rate
    FROM cases
    WINDOW rising AS (PARTITION BY as_of_year, scorer ORDER BY x)
)
SELECT
    as_of_year, scorer,
    count(*) AS n,
    count(*) FILTER (closed) AS positives,
    (avg(mid_rank) FILTER (closed) - (positives + 1) / 2) / nullif(n - positives, 0) AS auc,
    avg(hit_rate) FILTER (closed) AS average_precision
FROM placed
GROUP BY as_of_year, scorer
