-- with: features
SELECT user_id, movie_id,
       coalesce(release_year::DOUBLE, (SELECT median(release_year::DOUBLE) FROM features)) AS release_year,
       2000 - coalesce(release_year::DOUBLE, (SELECT median(release_year::DOUBLE) FROM features)) AS movie_age,
       release_year IS NULL AND (SELECT count(release_year) FROM features) > 0 AS imputed
FROM features
