-- uses: named_cells
SELECT
    line_id,
    max(as_bigint) FILTER (c = 'unitid') AS unitid,
    survey_year,
    max(as_number) FILTER (c = 'f2d01') AS f2d01,
    max(as_number) FILTER (c = 'f2d16') AS f2d16,
    max(as_number) FILTER (c = 'f2a02') AS f2a02,
    max(as_number) FILTER (c = 'f2a03') AS f2a03,
    max(as_number) FILTER (c = 'f2b02') AS f2b02,
    max(as_number) FILTER (c = 'f2b04') AS f2b04,
    max(as_number) FILTER (c = 'f2a04') AS f2a04,
    max(as_number) FILTER (c = 'f2a05b') AS f2a05b,
    max(as_number) FILTER (c = 'f2i03') AS f2i03,
    max(as_number) FILTER (c = 'f2i05') AS f2i05,
    max(as_number) FILTER (c = 'f2i07') AS f2i07,
    max(as_number) FILTER (c = 'f2h01') AS f2h01,
    max(as_number) FILTER (c = 'f2h02') AS f2h02,
    max(as_int) FILTER (c = 'f2fha') AS f2fha,
    max(as_text) FILTER (c = 'xf2d01') AS xf2d01,
    max(as_text) FILTER (c = 'xf2d16') AS xf2d16,
    max(as_text) FILTER (c = 'xf2a02') AS xf2a02,
    max(as_text) FILTER (c = 'xf2a03') AS xf2a03,
    max(as_text) FILTER (c = 'xf2b02') AS xf2b02,
    max(as_text) FILTER (c = 'xf2b04') AS xf2b04,
    max(as_text) FILTER (c = 'xf2a04') AS xf2a04,
    max(as_text) FILTER (c = 'xf2a05b') AS xf2a05b,
    max(as_text) FILTER (c = 'xf2i03') AS xf2i03,
    max(as_text) FILTER (c = 'xf2i05') AS xf2i05,
    max(as_text) FILTER (c = 'xf2i07') AS xf2i07,
    max(as_text) FILTER (c = 'xf2h01') AS xf2h01,
    max(as_text) FILTER (c = 'xf2h02') AS xf2h02
FROM named_cells
WHERE survey = 'finance'
GROUP BY line_id, survey_year
