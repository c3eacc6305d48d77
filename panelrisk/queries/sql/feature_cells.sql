-- uses: feature_matrices
SELECT unitid, as_of_year, feature, x
FROM feature_matrices
UNPIVOT INCLUDE NULLS (
    x FOR feature IN (COLUMNS(* EXCLUDE (unitid, as_of_year, closed_within_horizon)))
)
