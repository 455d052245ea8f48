-- with: features
SELECT 'high_rating' AS column_name, count(high_rating) AS n, avg(high_rating::DOUBLE) AS mean, stddev_samp(high_rating::DOUBLE) AS stddev, min(high_rating)::DOUBLE AS min, max(high_rating)::DOUBLE AS max FROM features
UNION ALL SELECT 'user_avg_rating', count(user_avg_rating), avg(user_avg_rating), stddev_samp(user_avg_rating), min(user_avg_rating), max(user_avg_rating) FROM features
UNION ALL SELECT 'movie_avg_rating', count(movie_avg_rating), avg(movie_avg_rating), stddev_samp(movie_avg_rating), min(movie_avg_rating), max(movie_avg_rating) FROM features
UNION ALL SELECT 'movie_popularity', count(movie_popularity), avg(movie_popularity::DOUBLE), stddev_samp(movie_popularity::DOUBLE), min(movie_popularity)::DOUBLE, max(movie_popularity)::DOUBLE FROM features
UNION ALL SELECT 'user_rating_count', count(user_rating_count), avg(user_rating_count::DOUBLE), stddev_samp(user_rating_count::DOUBLE), min(user_rating_count)::DOUBLE, max(user_rating_count)::DOUBLE FROM features
UNION ALL SELECT 'gender_encoded', count(gender_encoded), avg(gender_encoded::DOUBLE), stddev_samp(gender_encoded::DOUBLE), min(gender_encoded)::DOUBLE, max(gender_encoded)::DOUBLE FROM features
UNION ALL SELECT 'num_genres', count(num_genres), avg(num_genres::DOUBLE), stddev_samp(num_genres::DOUBLE), min(num_genres)::DOUBLE, max(num_genres)::DOUBLE FROM features
UNION ALL SELECT 'release_year', count(release_year), avg(release_year::DOUBLE), stddev_samp(release_year::DOUBLE), min(release_year)::DOUBLE, max(release_year)::DOUBLE FROM features
UNION ALL SELECT 'movie_age', count(movie_age), avg(movie_age::DOUBLE), stddev_samp(movie_age::DOUBLE), min(movie_age)::DOUBLE, max(movie_age)::DOUBLE FROM features
