-- with: split
SELECT user_id, movie_id, high_rating,
       (SELECT CASE WHEN sum(high_rating) * 2 > count(*) THEN 1.0 ELSE 0.0 END
        FROM split_features WHERE bucket < 80) AS prediction
FROM split_features WHERE bucket >= 80
