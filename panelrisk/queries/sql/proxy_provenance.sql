-- uses: typed_filings
WITH filings AS (SELECT * FROM typed_filings WHERE unitid IS NOT NULL)
SELECT
    line_id, unitid, survey_year, 'total_expenses' AS measure,
    coalesce(f2i07, f2b02) AS amount,
    f2i07 IS NULL AS is_proxy,
    if(f2i07 IS NULL, 'xf2b02', 'xf2i07') AS source_flag,
    if(f2i07 IS NULL, xf2b02, xf2i07) IN ('R', 'A') IS TRUE AS reported
FROM filings
UNION ALL
SELECT
    line_id, unitid, survey_year, 'change_in_net_assets',
    coalesce(f2i03, f2b04),
    f2i03 IS NULL,
    if(f2i03 IS NULL, 'xf2b04', 'xf2i03'),
    if(f2i03 IS NULL, xf2b04, xf2i03) IN ('R', 'A') IS TRUE
FROM filings
UNION ALL
SELECT
    line_id, unitid, survey_year, 'expendable_net_assets',
    coalesce(f2i05, if(isfinite(f2a04 + f2a05b), f2a04 + f2a05b, NULL)),
    f2i05 IS NULL,
    if(f2i05 IS NULL, 'xf2a04+xf2a05b', 'xf2i05'),
    if(f2i05 IS NULL, xf2a04 IN ('R', 'A') AND xf2a05b IN ('R', 'A'), xf2i05 IN ('R', 'A')) IS TRUE
FROM filings
