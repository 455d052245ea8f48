-- with: genre_rows
SELECT genre, avg(rating) AS avg_rating, count(*) AS n_ratings FROM genre_rows
GROUP BY genre ORDER BY avg_rating DESC, genre LIMIT 10
