WITH once AS (
    SELECT user_id, movie_id, ts, max(rating) AS rating FROM ratings GROUP BY ALL
), steps AS (
    SELECT *, lag(rating) OVER w AS before, first_value(rating) OVER whole AS first_rating, last_value(rating) OVER whole AS last_rating
    FROM once WHERE rating IS NOT NULL
    WINDOW w AS (PARTITION BY user_id, movie_id ORDER BY ts NULLS FIRST),
           whole AS (PARTITION BY user_id, movie_id ORDER BY ts NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
), changes AS (
    SELECT user_id, movie_id, any_value(first_rating) AS first_rating, any_value(last_rating) AS last_rating,
           count(*) FILTER (rating > before) AS n_up, count(*) FILTER (rating < before) AS n_down
    FROM steps GROUP BY user_id, movie_id
)
SELECT user_id, movie_id, first_rating, last_rating, coalesce(n_up, 0) AS n_up, coalesce(n_down, 0) AS n_down
FROM (SELECT user_id, movie_id FROM ratings GROUP BY ALL HAVING count(*) > 1) repeated
LEFT JOIN changes USING (user_id, movie_id)
