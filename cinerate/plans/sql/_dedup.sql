dedup AS (
    SELECT user_id, movie_id, rating, ts
    FROM (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                                       ORDER BY ts DESC NULLS LAST, rating DESC NULLS LAST) AS rn
          FROM ratings) ranked
    WHERE rn = 1
)
