-- uses: at_risk_cohorts
WITH members AS (
    SELECT unitid, as_of_year, (count(*) OVER (PARTITION BY unitid))::INT AS group_rows
    FROM at_risk_cohorts
    WHERE as_of_year < 2024
)
SELECT *, ((dense_rank() OVER (ORDER BY group_rows DESC, unitid) - 1) % 5)::INT AS fold
FROM members
