-- with: dedup
clean AS (
    SELECT d.* FROM dedup d
    WHERE d.user_id IN (SELECT user_id FROM raters)
      AND d.movie_id IN (SELECT movie_id FROM movies)
      AND d.rating BETWEEN 1 AND 5
),
labelled AS (
    SELECT user_id, movie_id, CASE WHEN rating >= 4 THEN 1 ELSE 0 END AS label,
           CAST(((h * h) % 2147483647) % 100 AS INTEGER) AS bucket
    FROM (SELECT *, (user_id * 1000003 + movie_id * 7919 + 42) % 2147483647 AS h FROM clean) c
),
train_labels AS (SELECT * FROM labelled WHERE bucket < 80),
movie_rate AS (SELECT movie_id, avg(label) AS movie_rate FROM train_labels GROUP BY movie_id),
test_scores AS (
    SELECT l.user_id, l.movie_id, l.label,
           coalesce(mr.movie_rate, (SELECT avg(label) FROM train_labels)) AS score
    FROM labelled l LEFT JOIN movie_rate mr ON mr.movie_id = l.movie_id
    WHERE l.bucket >= 80
),
predicted AS (
    SELECT *, CASE WHEN score >= 0.5 THEN 1.0 ELSE 0.0 END AS prediction FROM test_scores
),
cells AS (
    SELECT count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
           count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
           count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
           count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp
    FROM predicted
)
