-- with: joined
SELECT CASE WHEN rating >= 4 THEN 1 ELSE 0 END AS high_rating, count(*) AS n_rows,
       100.0 * count(*) / (SELECT count(*) FROM joined) AS pct
FROM joined GROUP BY 1
