-- with: joined
WITH segments AS (
    SELECT 'gender' AS segment_by, gender AS segment_value, user_id, rating FROM joined
    UNION ALL SELECT 'age', CAST(age AS VARCHAR), user_id, rating FROM joined
    UNION ALL SELECT 'occupation', CAST(occupation AS VARCHAR), user_id, rating FROM joined
    UNION ALL SELECT 'genre', unnest(string_split(genres, '|')), user_id, rating FROM joined
),
deviations AS (
    SELECT segment_by, segment_value, user_id, rating,
           rating - avg(rating) OVER (PARTITION BY segment_by, segment_value) AS apart
    FROM segments
),
per_user AS (
    SELECT segment_by, segment_value, user_id, count(*) AS n, sum(rating) AS stars, sum(apart) AS apart
    FROM deviations GROUP BY ALL
)
SELECT segment_by, segment_value, count(*) AS n_users, CAST(sum(n) AS BIGINT) AS n_ratings,
       sum(stars) / sum(n) AS avg_rating,
       sum(stars) / sum(n) - 1.96 * sqrt(sum(apart * apart)) / sum(n) AS lower,
       sum(stars) / sum(n) + 1.96 * sqrt(sum(apart * apart)) / sum(n) AS upper
FROM per_user GROUP BY segment_by, segment_value
