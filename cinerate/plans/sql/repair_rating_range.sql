SELECT user_id, movie_id,
       CASE WHEN rating < 1 THEN 1 WHEN rating > 5 THEN 5 ELSE rating END AS rating, ts,
       coalesce(rating < 1 OR rating > 5, false) AS repaired
FROM ratings
