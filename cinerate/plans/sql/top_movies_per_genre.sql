-- with: genre_rows
WITH counts AS (
    SELECT genre, movie_id, any_value(title) AS title, count(*) AS n_ratings
    FROM genre_rows GROUP BY genre, movie_id
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY genre ORDER BY n_ratings DESC, movie_id) AS INTEGER) AS rank
    FROM counts
)
SELECT genre, rank, movie_id, title, n_ratings FROM ranked WHERE rank <= 3
