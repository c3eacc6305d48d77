-- Each usable rating's decile among all ratings of its year and, if its outcome is known, among
-- the cases of its year. An edge is told from others by its lower neighbour and its way from there.
WITH ratings AS (
    SELECT *, unnest(if(outcome IS NULL, ['ratings'], ['ratings', 'cases'])) AS among
    FROM outside_ratings
    WHERE isfinite(score) AND score BETWEEN 0 AND 1
),
sorted AS (SELECT among, as_of_year, list(score ORDER BY score) AS scores FROM ratings GROUP BY ALL),
edges AS (
    SELECT DISTINCT
        among, as_of_year,
        scores[tenths // 10 + 1] AS below,
        if(below = scores[(tenths + 9) // 10 + 1], 0, tenths % 10) AS way
    FROM (SELECT *, unnest(range(11)) * (len(scores) - 1) AS tenths FROM sorted)
)
SELECT
    among, unitid, as_of_year, score, outcome,
    if(count(*) > 1, greatest(count(*) FILTER (below < score), 1), NULL)::INT AS decile
FROM ratings
JOIN edges USING (among, as_of_year)
GROUP BY ALL
