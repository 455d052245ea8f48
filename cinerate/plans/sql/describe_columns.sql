-- with: joined
SELECT * FROM (
    SELECT 'user_id' AS column_name, count(user_id) AS n, avg(user_id::DOUBLE) AS mean,
           stddev_samp(user_id::DOUBLE) AS stddev, min(user_id)::DOUBLE AS min, max(user_id)::DOUBLE AS max FROM joined
    UNION ALL SELECT 'movie_id', count(movie_id), avg(movie_id::DOUBLE), stddev_samp(movie_id::DOUBLE), min(movie_id)::DOUBLE, max(movie_id)::DOUBLE FROM joined
    UNION ALL SELECT 'rating', count(rating), avg(rating::DOUBLE), stddev_samp(rating::DOUBLE), min(rating)::DOUBLE, max(rating)::DOUBLE FROM joined
    UNION ALL SELECT 'ts', count(ts), avg(ts::DOUBLE), stddev_samp(ts::DOUBLE), min(ts)::DOUBLE, max(ts)::DOUBLE FROM joined
    UNION ALL SELECT 'age', count(age), avg(age::DOUBLE), stddev_samp(age::DOUBLE), min(age)::DOUBLE, max(age)::DOUBLE FROM joined
    UNION ALL SELECT 'occupation', count(occupation), avg(occupation::DOUBLE), stddev_samp(occupation::DOUBLE), min(occupation)::DOUBLE, max(occupation)::DOUBLE FROM joined
) s
