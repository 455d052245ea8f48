-- with: joined
SELECT string_split(genres, '|')[1] AS primary_genre, count(*) AS n_ratings
FROM joined GROUP BY 1 ORDER BY n_ratings DESC, primary_genre LIMIT 10
