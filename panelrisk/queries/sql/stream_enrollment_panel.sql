-- uses: enrollment_panel
SELECT * FROM enrollment_panel
