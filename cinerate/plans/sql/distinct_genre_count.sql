SELECT count(DISTINCT genre) AS n_genres
FROM (SELECT unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres IS NOT NULL) g
