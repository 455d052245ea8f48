SELECT user_id, count(*) AS n_ratings,
       count(*) FILTER (WHERE rating BETWEEN 6 AND 10) AS n_above_scale,
       count(*) FILTER (WHERE rating BETWEEN 1 AND 5) AS n_in_scale,
       max(rating) AS max_rating
FROM ratings GROUP BY user_id
HAVING count(*) FILTER (WHERE rating BETWEEN 6 AND 10) > 0
