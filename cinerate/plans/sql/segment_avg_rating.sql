-- with: joined
SELECT 25 AS age, round(avg(rating), 2) AS avg_rating FROM joined WHERE age = 25
