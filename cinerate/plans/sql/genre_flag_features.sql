SELECT movie_id,
       CAST(coalesce(list_contains(string_split(genres, '|'), 'Action'), false) AS INTEGER) AS genre_action,
       CAST(coalesce(list_contains(string_split(genres, '|'), 'Adventure'), false) AS INTEGER) AS genre_adventure,
       CAST(coalesce(list_contains(string_split(genres, '|'), 'Animation'), false) AS INTEGER) AS genre_animation,
       CAST(coalesce(list_contains(string_split(genres, '|'), 'Children''s'), false) AS INTEGER) AS genre_childrens,
       CAST(coalesce(list_contains(string_split(genres, '|'), 'Comedy'), false) AS INTEGER) AS genre_comedy,
       CAST(coalesce(list_contains(string_split(genres, '|'), 'Crime'), false) AS INTEGER) AS genre_crime,
       CAST(coalesce(list_contains(string_split(genres, '|'), 'Documentary'), false) AS INTEGER) AS genre_documentary,
       CAST(coalesce(list_contains(string_split(genres, '|'), 'Drama'), false) AS INTEGER) AS genre_drama,
       CAST(coalesce(list_contains(string_split(genres, '|'), 'Fantasy'), false) AS INTEGER) AS genre_fantasy,
       CAST(coalesce(list_contains(string_split(genres, '|'), 'Film-Noir'), false) AS INTEGER) AS genre_film_noir,
       CAST(coalesce(list_contains(string_split(genres, '|'), 'Horror'), false) AS INTEGER) AS genre_horror,
       CAST(coalesce(list_contains(string_split(genres, '|'), 'Musical'), false) AS INTEGER) AS genre_musical,
       CAST(coalesce(list_contains(string_split(genres, '|'), 'Mystery'), false) AS INTEGER) AS genre_mystery,
       CAST(coalesce(list_contains(string_split(genres, '|'), 'Romance'), false) AS INTEGER) AS genre_romance,
       CAST(coalesce(list_contains(string_split(genres, '|'), 'Sci-Fi'), false) AS INTEGER) AS genre_sci_fi,
       CAST(coalesce(list_contains(string_split(genres, '|'), 'Thriller'), false) AS INTEGER) AS genre_thriller,
       CAST(coalesce(list_contains(string_split(genres, '|'), 'War'), false) AS INTEGER) AS genre_war,
       CAST(coalesce(list_contains(string_split(genres, '|'), 'Western'), false) AS INTEGER) AS genre_western
FROM movies
