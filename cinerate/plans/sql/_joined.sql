-- with: dedup
joined AS (
    SELECT d.user_id, d.movie_id, d.rating, d.ts, u.gender, u.age, u.occupation, u.zip_code,
           coalesce(m.title, 'Unknown') AS title, coalesce(m.genres, 'Unknown') AS genres
    FROM dedup d
    JOIN raters u ON u.user_id = d.user_id
    JOIN movies m ON m.movie_id = d.movie_id
    WHERE d.rating BETWEEN 1 AND 5
)
