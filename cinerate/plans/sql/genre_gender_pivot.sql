-- with: genre_rows
SELECT genre, avg(rating) FILTER (WHERE gender = 'F') AS avg_f,
       avg(rating) FILTER (WHERE gender = 'M') AS avg_m
FROM genre_rows GROUP BY genre
