-- uses: exit_years
WITH decoded AS (
    SELECT
        unitid, edition_year,
        (trim(closedat, ' ') = '-2') IS TRUE
            AND (deathyr != -2) IS NOT TRUE
            AND (cyactive = 3) IS NOT TRUE AS is_open,
        CASE
            WHEN regexp_full_match(closedat, '\d\d?/\d\d?/\d{4}')
                AND TRY_CAST(right(closedat, 4) AS INT) BETWEEN 1678 AND 2261
            THEN year(try_strptime(closedat, '%m/%d/%Y'))
        END AS closing_year
    FROM directory_editions
    WHERE edition_year BETWEEN 2014 AND 2024
),
listed AS (
    SELECT unitid, max(edition_year) FILTER (is_open) AS last_open_year FROM decoded GROUP BY unitid
),
closings AS (
    SELECT
        unitid,
        min(edition_year) AS first_flagged,
        arg_max(closing_year, edition_year) FILTER (closing_year IS NOT NULL) AS closing_year
    FROM decoded
    JOIN listed USING (unitid)
    WHERE last_open_year IS NULL OR edition_year > last_open_year
    GROUP BY unitid
),
sourced AS (
    SELECT *, CASE
        WHEN listed.unitid IS NULL THEN 'unlisted'
        WHEN last_open_year = 2024 THEN 'open'
        WHEN closing_year IS NOT NULL THEN 'dated'
        WHEN first_flagged IS NOT NULL THEN 'flagged'
        ELSE 'delisted'
    END AS register_source
    FROM exit_years
    LEFT JOIN listed USING (unitid)
    LEFT JOIN closings USING (unitid)
)
SELECT
    unitid, exit_year, exit_source, last_open_year,
    CASE register_source
        WHEN 'dated' THEN closing_year
        WHEN 'flagged' THEN first_flagged
        WHEN 'delisted' THEN last_open_year + 1
    END::INT AS register_exit_year,
    register_source,
    exit_year - register_exit_year AS year_error
FROM sourced
