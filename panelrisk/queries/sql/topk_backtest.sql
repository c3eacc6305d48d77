-- uses: cumulative_gains
SELECT
    as_of_year, k,
    count(*) FILTER (outcome AND risk_rank <= k) AS caught,
    caught / k AS hit_rate,
    caught / nullif(count(*) FILTER (outcome), 0) AS share_of_exits,
    avg(outcome::INT) AS base_rate
FROM (SELECT as_of_year, risk_rank, outcome, unnest([25, 50, 100, 200]) AS k FROM cumulative_gains)
GROUP BY as_of_year, k
