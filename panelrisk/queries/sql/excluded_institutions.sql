SELECT
    unitid, control, sector,
    sector IN (1, 3, 4, 6, 7, 9) IS TRUE AS by_sector,
    control IN (1, 3) IS TRUE AS by_control,
    count(*) AS dropped_rows
FROM finance_filings
JOIN directory_current USING (unitid)
WHERE by_sector OR by_control
GROUP BY ALL
