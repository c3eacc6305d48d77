SELECT
    as_of_year,
    CASE
        WHEN (isfinite(score) AND score > -0.01 AND score <= 1.01) IS NOT TRUE THEN 'unbanded'
        WHEN score <= 0.25 THEN 'low'
        WHEN score <= 0.5 THEN 'medium'
        WHEN score <= 0.75 THEN 'high'
        ELSE 'very high'
    END AS risk_band,
    count(*) AS n,
    count(outcome) AS known,
    count(*) FILTER (outcome) AS exits,
    avg(outcome::INT) AS exit_rate
FROM outside_ratings
GROUP BY ALL
