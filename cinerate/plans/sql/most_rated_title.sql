-- with: joined
SELECT title, count(*) AS n_ratings FROM joined GROUP BY title
ORDER BY n_ratings DESC, title LIMIT 1
