-- uses: model_ready_panel, directory_status
SELECT
    panel.*, instnm, stabbr, control, sector, act,
    coalesce(status.closed_by_2024, true) AS closed_by_2024,
    closed_date,
    status.unitid IS NOT NULL AS in_hd2024
FROM model_ready_panel AS panel
LEFT JOIN directory_current AS listing ON listing.unitid = panel.unitid
LEFT JOIN directory_status AS status ON status.unitid = panel.unitid
