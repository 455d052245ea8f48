-- with: genre_rows
SELECT genre, gender, avg(rating) AS avg_rating, count(*) AS n_ratings FROM genre_rows
GROUP BY genre, gender ORDER BY genre, gender NULLS FIRST
