-- uses: institution_rollup
SELECT
    last_year,
    count(*) AS closed_institutions,
    count(*) FILTER (NOT in_hd2024) AS unlisted_institutions
FROM institution_rollup
WHERE closed_by_2024
GROUP BY last_year
