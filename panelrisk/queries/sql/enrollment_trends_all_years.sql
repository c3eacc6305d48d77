-- uses: enrollment_panel, enrollment_windows
SELECT panel.unitid, survey_year, points, last_total, mean_total, slope, pct_change
FROM enrollment_panel AS panel
JOIN enrollment_windows AS windows ON windows.unitid = panel.unitid AND as_of_year = survey_year
