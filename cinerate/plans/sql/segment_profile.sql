-- with: joined
SELECT gender, age, count(*) AS n_ratings, avg(rating) AS avg_rating,
       100.0 * avg(CASE WHEN rating >= 4 THEN 1.0 ELSE 0.0 END) AS pct_high
FROM joined GROUP BY gender, age
