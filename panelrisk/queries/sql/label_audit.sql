-- uses: labeled_panel, excluded_institutions, exit_years, merged_directory
SELECT
    count(*) AS panel_rows,
    count(*) FILTER (in_hd2024) AS matched_rows,
    count(*) FILTER (closed_by_2024) AS closed_rows,
    count(DISTINCT unitid) AS institutions,
    (SELECT count(*) FROM excluded_institutions) AS excluded,
    (SELECT count(*) FROM exit_years) AS in_scope,
    (SELECT count(*) FROM exit_years WHERE exit_source = 'dated') AS dated_exits,
    (SELECT count(*) FROM exit_years WHERE exit_source = 'flagged') AS flagged_exits,
    (SELECT count(*) FROM exit_years WHERE exit_source = 'silent') AS silent_exits,
    (SELECT count(exit_year) FROM exit_years) AS with_exit_year,
    (SELECT count(*) FROM merged_directory WHERE found_in = 'prior') AS added_by_prior
FROM labeled_panel
