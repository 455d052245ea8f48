-- with: joined
user_stats AS (
    SELECT user_id, avg(rating) AS user_avg_rating, count(*) AS user_rating_count
    FROM joined GROUP BY user_id
),
movie_stats AS (
    SELECT movie_id, avg(rating) AS movie_avg_rating, count(*) AS movie_popularity
    FROM joined GROUP BY movie_id
),
features AS (
    SELECT j.*,
           CASE WHEN j.rating >= 4 THEN 1 ELSE 0 END AS high_rating,
           us.user_avg_rating, ms.movie_avg_rating, ms.movie_popularity, us.user_rating_count,
           CASE WHEN j.gender = 'F' THEN 1 ELSE 0 END AS gender_encoded,
           CAST(len(string_split(j.genres, '|')) AS INTEGER) AS num_genres,
           CAST(nullif(regexp_extract(j.title, '\(([0-9]{4})\)', 1), '') AS INTEGER) AS release_year,
           2000 - CAST(nullif(regexp_extract(j.title, '\(([0-9]{4})\)', 1), '') AS INTEGER) AS movie_age
    FROM joined j
    JOIN user_stats us ON us.user_id = j.user_id
    JOIN movie_stats ms ON ms.movie_id = j.movie_id
)
