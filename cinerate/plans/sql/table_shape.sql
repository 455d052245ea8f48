-- with: joined
SELECT 'ratings' AS table_name, count(*) AS n_rows, 4 AS n_columns FROM ratings
UNION ALL SELECT 'raters', count(*), 5 FROM raters
UNION ALL SELECT 'movies', count(*), 3 FROM movies
UNION ALL SELECT 'joined', count(*), 10 FROM joined
