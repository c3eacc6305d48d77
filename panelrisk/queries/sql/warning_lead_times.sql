-- uses: exit_years
WITH warned AS (
    SELECT
        count(score) > 0 AS was_rated,
        max(exit_year - as_of_year) FILTER (score > 0.5) AS lead_years
    FROM exit_years
    LEFT JOIN outside_ratings AS ratings
        ON ratings.unitid = exit_years.unitid
        AND as_of_year < exit_year AND isfinite(score) AND score BETWEEN 0 AND 1
    WHERE exit_year <= 2024
    GROUP BY exit_years.unitid
)
SELECT was_rated, lead_years, count(*) AS exits FROM warned GROUP BY ALL
