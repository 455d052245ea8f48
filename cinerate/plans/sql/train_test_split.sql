-- with: split
SELECT user_id, movie_id, bucket, CASE WHEN bucket < 80 THEN 'train' ELSE 'test' END AS split,
       CASE WHEN bucket < 80 THEN CAST(bucket % 3 AS INTEGER) END AS fold
FROM split_features
