-- uses: model_ready_panel
SELECT DISTINCT * FROM model_ready_panel
