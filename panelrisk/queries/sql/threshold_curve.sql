-- uses: rated_cases
SELECT DISTINCT
    score AS threshold,
    count(*) OVER falling AS flagged,
    count(*) FILTER (outcome) OVER falling AS caught,
    caught / flagged AS hit_rate,
    caught / nullif(count(*) FILTER (outcome) OVER (), 0) AS recall,
    (flagged - caught) / nullif(count(*) FILTER (NOT outcome) OVER (), 0) AS false_alarm_rate
FROM rated_cases
WINDOW falling AS (ORDER BY score DESC)
