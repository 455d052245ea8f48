-- with: dedup
SELECT user_id, movie_id, rating, ts FROM dedup
