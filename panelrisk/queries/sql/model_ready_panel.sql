-- uses: typed_filings
WITH measures AS (
    SELECT
        line_id, unitid, survey_year, f2d01, f2d16, f2a02, f2a03,
        coalesce(f2i07, f2b02) AS total_expenses,
        coalesce(f2i03, f2b04) AS change_in_net_assets,
        coalesce(f2i05, if(isfinite(f2a04 + f2a05b), f2a04 + f2a05b, NULL)) AS expendable_net_assets,
        if(isfinite(f2a02 / f2a03), f2a02 / f2a03, NULL) AS assets_to_liabilities,
        if(isfinite(change_in_net_assets / f2d16), change_in_net_assets / f2d16, NULL)
            AS operating_margin,
        if(isfinite(total_expenses / f2d16), total_expenses / f2d16, NULL) AS expenses_to_revenue,
        f2h01 AS endowment_boy,
        f2h02 AS endowment_eoy,
        xf2d01 IN ('R', 'A') IS TRUE AS q_f2d01,
        xf2d16 IN ('R', 'A') IS TRUE AS q_f2d16,
        xf2a02 IN ('R', 'A') IS TRUE AS q_f2a02,
        xf2a03 IN ('R', 'A') IS TRUE AS q_f2a03,
        if(f2i07 IS NULL, xf2b02, xf2i07) IN ('R', 'A') IS TRUE AS q_total_expenses,
        if(f2i03 IS NULL, xf2b04, xf2i03) IN ('R', 'A') IS TRUE AS q_change_in_net_assets,
        if(f2i05 IS NULL, xf2a04 IN ('R', 'A') AND xf2a05b IN ('R', 'A'), xf2i05 IN ('R', 'A'))
            IS TRUE AS q_expendable_net_assets,
        xf2h02 IN ('R', 'A') IS TRUE AS q_endowment_eoy
    FROM typed_filings
    WHERE unitid IS NOT NULL
)
SELECT
    *,
    list_sum([*COLUMNS('^q_')]::INT[])::INT AS reported_field_count,
    reported_field_count = 8 AS all_fields_reported
FROM measures
