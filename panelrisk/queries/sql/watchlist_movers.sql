-- uses: ranked_ratings
WITH banded AS (
    SELECT
        *,
        greatest(ceil(score * 4), 1)::INT AS band_no,
        ['low', 'medium', 'high', 'very high'][band_no] AS band
    FROM ranked_ratings
),
moves AS (
    SELECT
        later.as_of_year, later.unitid, later.instnm, later.stabbr,
        earlier.score AS previous_score, later.score,
        earlier.risk_rank AS previous_rank, later.risk_rank,
        earlier.risk_rank - later.risk_rank AS rank_change,
        earlier.band AS previous_band, later.band AS risk_band,
        later.band_no - earlier.band_no AS band_change
    FROM banded AS later
    JOIN banded AS earlier
        ON earlier.unitid = later.unitid AND earlier.as_of_year = later.as_of_year - 1
)
SELECT
    as_of_year,
    row_number() OVER (
        PARTITION BY as_of_year ORDER BY abs(band_change) DESC, abs(rank_change) DESC, unitid
    ) AS mover_rank,
    * EXCLUDE (as_of_year)
FROM moves
