WITH entries AS (
    SELECT movie_id, title, trim(regexp_replace(lower(title), '[ \t\r\n]+', ' ', 'g')) AS name FROM movies
), films AS (
    SELECT movie_id, title, min(movie_id) OVER (PARTITION BY CASE WHEN name <> '' THEN name ELSE 'id ' || chr(10) || movie_id END) AS film_id
    FROM entries
), latest AS (
    SELECT r.user_id, f.film_id, r.rating,
           row_number() OVER (PARTITION BY r.user_id, f.film_id ORDER BY r.ts DESC NULLS LAST, r.rating DESC NULLS LAST) AS nth
    FROM ratings r JOIN films f USING (movie_id)
), rated AS (
    SELECT film_id, count(*) AS n_ratings, avg(rating) AS avg_rating
    FROM latest WHERE nth = 1 AND rating BETWEEN 1 AND 5 AND user_id IN (SELECT user_id FROM raters)
    GROUP BY film_id
)
SELECT f.film_id AS movie_id, any_value(f.title) FILTER (f.movie_id = f.film_id) AS title, count(*) AS n_entries,
       coalesce(any_value(n_ratings), 0) AS n_ratings, any_value(avg_rating) AS avg_rating
FROM films f LEFT JOIN rated USING (film_id)
GROUP BY f.film_id
