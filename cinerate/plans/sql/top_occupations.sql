-- with: joined
SELECT occupation, avg(rating) AS avg_rating, count(*) AS n_ratings FROM joined
GROUP BY occupation ORDER BY avg_rating DESC, occupation NULLS LAST LIMIT 10
