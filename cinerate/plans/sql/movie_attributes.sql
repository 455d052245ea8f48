SELECT movie_id, title,
       CAST(nullif(regexp_extract(title, '\(([0-9]{4})\)', 1), '') AS INTEGER) AS release_year,
       2000 - CAST(nullif(regexp_extract(title, '\(([0-9]{4})\)', 1), '') AS INTEGER) AS movie_age,
       CAST(len(string_split(genres, '|')) AS INTEGER) AS num_genres,
       string_split(genres, '|')[1] AS primary_genre
FROM movies
