WITH listed AS (
    SELECT DISTINCT unitid, edition_year, instnm, stabbr, control, sector FROM directory_editions
),
islands AS (
    SELECT *, edition_year - row_number() OVER (
        PARTITION BY unitid, instnm, stabbr, control, sector ORDER BY edition_year
    ) AS island
    FROM listed
),
versions AS (
    SELECT
        unitid, min(edition_year) AS valid_from, max(edition_year) AS valid_to,
        instnm, stabbr, control, sector,
        (sector IN (1, 3, 4, 6, 7, 9) OR control IN (1, 3)) IS NOT TRUE AS in_scope
    FROM islands
    GROUP BY unitid, instnm, stabbr, control, sector, island
)
SELECT
    unitid,
    (row_number() OVER in_order)::INT AS version_no,
    * EXCLUDE (unitid),
    CASE in_scope::INT - lag(in_scope::INT) OVER in_order
        WHEN 1 THEN 'entered'
        WHEN -1 THEN 'left'
    END AS scope_change
FROM versions
WINDOW in_order AS (PARTITION BY unitid ORDER BY valid_from)
