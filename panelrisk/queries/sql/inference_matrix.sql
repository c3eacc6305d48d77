-- uses: feature_matrices
SELECT * EXCLUDE (closed_within_horizon) FROM feature_matrices WHERE as_of_year = 2024
