-- with: joined
SELECT 'ratings' AS table_name, 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS null_count FROM ratings
UNION ALL SELECT 'ratings', 'movie_id', count(*) FILTER (WHERE movie_id IS NULL) FROM ratings
UNION ALL SELECT 'ratings', 'rating', count(*) FILTER (WHERE rating IS NULL) FROM ratings
UNION ALL SELECT 'ratings', 'ts', count(*) FILTER (WHERE ts IS NULL) FROM ratings
UNION ALL SELECT 'raters', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM raters
UNION ALL SELECT 'raters', 'gender', count(*) FILTER (WHERE gender IS NULL) FROM raters
UNION ALL SELECT 'raters', 'age', count(*) FILTER (WHERE age IS NULL) FROM raters
UNION ALL SELECT 'raters', 'occupation', count(*) FILTER (WHERE occupation IS NULL) FROM raters
UNION ALL SELECT 'raters', 'zip_code', count(*) FILTER (WHERE zip_code IS NULL) FROM raters
UNION ALL SELECT 'movies', 'movie_id', count(*) FILTER (WHERE movie_id IS NULL) FROM movies
UNION ALL SELECT 'movies', 'title', count(*) FILTER (WHERE title IS NULL) FROM movies
UNION ALL SELECT 'movies', 'genres', count(*) FILTER (WHERE genres IS NULL) FROM movies
UNION ALL SELECT 'joined', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM joined
UNION ALL SELECT 'joined', 'movie_id', count(*) FILTER (WHERE movie_id IS NULL) FROM joined
UNION ALL SELECT 'joined', 'rating', count(*) FILTER (WHERE rating IS NULL) FROM joined
UNION ALL SELECT 'joined', 'ts', count(*) FILTER (WHERE ts IS NULL) FROM joined
UNION ALL SELECT 'joined', 'gender', count(*) FILTER (WHERE gender IS NULL) FROM joined
UNION ALL SELECT 'joined', 'age', count(*) FILTER (WHERE age IS NULL) FROM joined
UNION ALL SELECT 'joined', 'occupation', count(*) FILTER (WHERE occupation IS NULL) FROM joined
UNION ALL SELECT 'joined', 'zip_code', count(*) FILTER (WHERE zip_code IS NULL) FROM joined
UNION ALL SELECT 'joined', 'title', count(*) FILTER (WHERE title IS NULL) FROM joined
UNION ALL SELECT 'joined', 'genres', count(*) FILTER (WHERE genres IS NULL) FROM joined
