-- with: features
split_features AS (
    SELECT f.*, CAST(((h * h) % 2147483647) % 100 AS INTEGER) AS bucket
    FROM (SELECT *, (user_id * 1000003 + movie_id * 7919 + 42) % 2147483647 AS h
          FROM features) f
)
