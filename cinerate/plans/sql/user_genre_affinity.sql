-- with: genre_rows
WITH counts AS (
    SELECT user_id, genre, count(*) AS n_rows FROM genre_rows GROUP BY user_id, genre
),
shares AS (
    SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY user_id) AS user_share FROM counts
),
overall AS (
    SELECT genre, sum(n_rows) / (SELECT count(*) FROM genre_rows) AS global_share
    FROM counts GROUP BY genre
)
SELECT s.user_id, s.genre, s.n_rows, s.user_share, o.global_share,
       s.user_share / o.global_share AS lift
FROM shares s JOIN overall o ON o.genre = s.genre
