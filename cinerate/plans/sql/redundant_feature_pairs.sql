-- with: correlations
SELECT col_a, col_b, r FROM matrix
WHERE col_a < col_b AND abs(r) > 0.8
ORDER BY abs(r) DESC, col_a, col_b
