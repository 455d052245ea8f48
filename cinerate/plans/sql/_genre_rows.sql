-- with: joined
genre_rows AS (
    SELECT j.*, unnest(string_split(j.genres, '|')) AS genre
    FROM joined j
)
