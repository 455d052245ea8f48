-- with: genre_rows
SELECT user_id, movie_id, rating, gender, age, occupation, genre FROM genre_rows
