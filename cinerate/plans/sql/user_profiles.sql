-- with: joined
SELECT user_id, avg(rating) AS avg_rating, count(*) AS n_ratings FROM joined GROUP BY user_id
