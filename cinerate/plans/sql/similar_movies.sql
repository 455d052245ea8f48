-- with: joined
WITH fans AS (
    SELECT user_id, movie_id, count(*) OVER (PARTITION BY movie_id) AS n FROM joined WHERE rating >= 4
), pairs AS (
    SELECT a.movie_id, b.movie_id AS similar_movie_id, count(*) AS n_common, count(*) / (any_value(a.n) + any_value(b.n) - count(*)) AS similarity
    FROM fans a JOIN fans b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id
)
SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_movie_id) AS rank,
       similar_movie_id, n_common, similarity
FROM pairs
QUALIFY rank <= 10
