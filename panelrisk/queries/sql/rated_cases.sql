-- Parquet statistics leave NaN out, so DuckDB may skip a range filter that would have removed it.
SELECT *
FROM outside_ratings
WHERE isfinite(score) AND score BETWEEN 0 AND 1 AND outcome IS NOT NULL
