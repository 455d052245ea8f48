SELECT user_id, movie_id, rating, ts FROM ratings
WHERE rating IS NOT NULL AND (rating < 1 OR rating > 5)
