-- with: genre_rows
WITH grouped AS (
    SELECT 'gender' AS group_by, gender AS group_value, genre FROM genre_rows
    UNION ALL
    SELECT 'age', CAST(age AS VARCHAR), genre FROM genre_rows
),
counts AS (
    SELECT group_by, group_value, genre, count(*) AS n_rows FROM grouped
    GROUP BY group_by, group_value, genre
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY group_by, group_value
                                      ORDER BY n_rows DESC, genre) AS INTEGER) AS rank,
           sum(n_rows) OVER (PARTITION BY group_by, group_value) AS total
    FROM counts
)
SELECT group_by, group_value, rank, genre, n_rows, 100.0 * n_rows / total AS share_pct
FROM ranked WHERE rank <= 5
