-- with: correlations
SELECT col_a, col_b, r FROM matrix
