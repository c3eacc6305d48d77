SELECT
    coalesce(newer.unitid, older.unitid) AS unitid,
    coalesce(newer.instnm, older.instnm) AS instnm,
    coalesce(newer.stabbr, older.stabbr) AS stabbr,
    coalesce(newer.control, older.control) AS control,
    coalesce(newer.sector, older.sector) AS sector,
    CASE
        WHEN newer.unitid IS NULL THEN 'prior' WHEN older.unitid IS NULL THEN 'current' ELSE 'both'
    END AS found_in
FROM directory_current AS newer
FULL JOIN directory_prior AS older ON newer.unitid = older.unitid
