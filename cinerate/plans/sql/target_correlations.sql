-- with: features
WITH long_rows AS (
    UNPIVOT (SELECT rating::DOUBLE AS target, age::DOUBLE AS age, occupation::DOUBLE AS occupation,
                    user_avg_rating::DOUBLE AS user_avg_rating, movie_avg_rating::DOUBLE AS movie_avg_rating,
                    movie_popularity::DOUBLE AS movie_popularity, user_rating_count::DOUBLE AS user_rating_count,
                    gender_encoded::DOUBLE AS gender_encoded, num_genres::DOUBLE AS num_genres,
                    release_year::DOUBLE AS release_year, movie_age::DOUBLE AS movie_age
             FROM features)
    ON age, occupation, user_avg_rating, movie_avg_rating, movie_popularity, user_rating_count,
       gender_encoded, num_genres, release_year, movie_age
    INTO NAME feature VALUE val
),
r AS (
    SELECT feature,
           CASE WHEN count(*) < 2 OR stddev_samp(val) = 0 OR stddev_samp(target) = 0 THEN NULL
                ELSE covar_samp(val, target) / (stddev_samp(val) * stddev_samp(target)) END AS r
    FROM long_rows WHERE val IS NOT NULL AND target IS NOT NULL
    GROUP BY feature
)
SELECT feature, r, CAST(row_number() OVER (ORDER BY round(abs(r), 12) DESC NULLS LAST, feature) AS INTEGER) AS rank
FROM r
