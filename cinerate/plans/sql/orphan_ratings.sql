SELECT r.user_id, r.movie_id, r.rating, r.ts,
       r.user_id NOT IN (SELECT user_id FROM raters) AS missing_user,
       r.movie_id NOT IN (SELECT movie_id FROM movies) AS missing_movie
FROM ratings r
WHERE r.user_id NOT IN (SELECT user_id FROM raters) OR r.movie_id NOT IN (SELECT movie_id FROM movies)
