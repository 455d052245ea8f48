-- with: joined
WITH pop AS (SELECT movie_id, count(*) AS popularity FROM joined GROUP BY movie_id)
SELECT count(*) AS n_movies, min(popularity) AS min_popularity, avg(popularity) AS mean_popularity,
       max(popularity) AS max_popularity,
       (SELECT movie_id FROM pop ORDER BY popularity DESC, movie_id LIMIT 1) AS top_movie_id,
       max(popularity) / sum(popularity)::DOUBLE AS top_share
FROM pop
