-- with: split
WITH complete AS (
    SELECT * FROM split_features
    WHERE age IS NOT NULL AND occupation IS NOT NULL AND user_avg_rating IS NOT NULL AND movie_avg_rating IS NOT NULL AND movie_popularity IS NOT NULL AND user_rating_count IS NOT NULL AND gender_encoded IS NOT NULL AND num_genres IS NOT NULL AND release_year IS NOT NULL AND movie_age IS NOT NULL
),
train_sd AS (
    SELECT stddev_samp(age::DOUBLE) AS s_age,
           stddev_samp(occupation::DOUBLE) AS s_occupation,
           stddev_samp(user_avg_rating::DOUBLE) AS s_user_avg_rating,
           stddev_samp(movie_avg_rating::DOUBLE) AS s_movie_avg_rating,
           stddev_samp(movie_popularity::DOUBLE) AS s_movie_popularity,
           stddev_samp(user_rating_count::DOUBLE) AS s_user_rating_count,
           stddev_samp(gender_encoded::DOUBLE) AS s_gender_encoded,
           stddev_samp(num_genres::DOUBLE) AS s_num_genres,
           stddev_samp(release_year::DOUBLE) AS s_release_year,
           stddev_samp(movie_age::DOUBLE) AS s_movie_age
    FROM complete WHERE bucket < 80
)
SELECT user_id, movie_id,
       CASE WHEN coalesce(s_age, 0) = 0 THEN 0.0 ELSE age / s_age END AS age,
       CASE WHEN coalesce(s_occupation, 0) = 0 THEN 0.0 ELSE occupation / s_occupation END AS occupation,
       CASE WHEN coalesce(s_user_avg_rating, 0) = 0 THEN 0.0 ELSE user_avg_rating / s_user_avg_rating END AS user_avg_rating,
       CASE WHEN coalesce(s_movie_avg_rating, 0) = 0 THEN 0.0 ELSE movie_avg_rating / s_movie_avg_rating END AS movie_avg_rating,
       CASE WHEN coalesce(s_movie_popularity, 0) = 0 THEN 0.0 ELSE movie_popularity / s_movie_popularity END AS movie_popularity,
       CASE WHEN coalesce(s_user_rating_count, 0) = 0 THEN 0.0 ELSE user_rating_count / s_user_rating_count END AS user_rating_count,
       CASE WHEN coalesce(s_gender_encoded, 0) = 0 THEN 0.0 ELSE gender_encoded / s_gender_encoded END AS gender_encoded,
       CASE WHEN coalesce(s_num_genres, 0) = 0 THEN 0.0 ELSE num_genres / s_num_genres END AS num_genres,
       CASE WHEN coalesce(s_release_year, 0) = 0 THEN 0.0 ELSE release_year / s_release_year END AS release_year,
       CASE WHEN coalesce(s_movie_age, 0) = 0 THEN 0.0 ELSE movie_age / s_movie_age END AS movie_age
FROM complete, train_sd
