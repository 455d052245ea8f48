-- with: joined
SELECT movie_id, avg(rating) AS avg_rating, count(*) AS popularity FROM joined GROUP BY movie_id
