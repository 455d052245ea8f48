-- with: joined
SELECT age, 100.0 * avg(CASE WHEN rating >= 4 THEN 1.0 ELSE 0.0 END) AS pct_high,
       count(*) AS n_ratings
FROM joined GROUP BY age ORDER BY age NULLS FIRST
