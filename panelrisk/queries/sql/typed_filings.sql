-- The filings with their amounts as numbers, and all their flags.
WITH parsed AS (
    SELECT
        line_id, unitid, survey_year, received_at, COLUMNS('^xf2'),
        TRY_CAST(
            regexp_extract(
                COLUMNS('^f2[abdhi]\d'), '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1
            ) AS DOUBLE
        ),
        len(list_filter([*COLUMNS('^f2[abdhi]\d')], lambda cell: trim(cell, ' ') != '')) AS written
    FROM finance_filings
),
finite AS (
    SELECT
        line_id, unitid, survey_year, received_at, written, COLUMNS('^xf2'),
        CASE WHEN isfinite(COLUMNS('^f2[abdhi]\d')) THEN COLUMNS('^f2[abdhi]\d') END
    FROM parsed
)
SELECT *, (written - list_count([*COLUMNS('^f2[abdhi]\d')]))::INT AS junk_cells
FROM finite
