-- with: features
complete_rows AS (
    SELECT row_number() OVER () AS rid,
           age::DOUBLE AS age, occupation::DOUBLE AS occupation,
           user_avg_rating::DOUBLE AS user_avg_rating, movie_avg_rating::DOUBLE AS movie_avg_rating,
           movie_popularity::DOUBLE AS movie_popularity, user_rating_count::DOUBLE AS user_rating_count,
           gender_encoded::DOUBLE AS gender_encoded, num_genres::DOUBLE AS num_genres,
           release_year::DOUBLE AS release_year, movie_age::DOUBLE AS movie_age,
           high_rating::DOUBLE AS high_rating
    FROM features
    WHERE age IS NOT NULL AND occupation IS NOT NULL AND user_avg_rating IS NOT NULL
      AND movie_avg_rating IS NOT NULL AND movie_popularity IS NOT NULL
      AND user_rating_count IS NOT NULL AND gender_encoded IS NOT NULL AND num_genres IS NOT NULL
      AND release_year IS NOT NULL AND movie_age IS NOT NULL AND high_rating IS NOT NULL
),
long_rows AS (
    UNPIVOT complete_rows
    ON age, occupation, user_avg_rating, movie_avg_rating, movie_popularity, user_rating_count,
       gender_encoded, num_genres, release_year, movie_age, high_rating
    INTO NAME col VALUE val
),
matrix AS (
    SELECT a.col AS col_a, b.col AS col_b,
           CASE WHEN a.col = b.col THEN 1.0
                WHEN count(*) < 2 OR stddev_samp(a.val) = 0 OR stddev_samp(b.val) = 0 THEN NULL
                ELSE covar_samp(a.val, b.val) / (stddev_samp(a.val) * stddev_samp(b.val)) END AS r
    FROM long_rows a JOIN long_rows b ON a.rid = b.rid
    GROUP BY a.col, b.col
)
