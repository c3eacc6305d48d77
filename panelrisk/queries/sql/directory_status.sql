SELECT
    unitid,
    trim(closedat, ' ') IS DISTINCT FROM '-2' AS closedat_set,
    (deathyr != -2) IS TRUE AS deathyr_set,
    (cyactive = 3) IS TRUE AS inactive,
    closedat_set OR deathyr_set OR inactive AS closed_by_2024,
    CASE
        WHEN regexp_full_match(closedat, '\d\d?/\d\d?/\d{4}')
            AND TRY_CAST(right(closedat, 4) AS INT) BETWEEN 1678 AND 2261
        THEN try_strptime(closedat, '%m/%d/%Y')::DATE
    END AS closed_date
FROM directory_current
