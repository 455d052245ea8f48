SELECT user_id, movie_id, count(*) AS n_rows FROM ratings
GROUP BY user_id, movie_id HAVING count(*) > 1
