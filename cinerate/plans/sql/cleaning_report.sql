-- with: dedup
WITH marked AS (
    SELECT d.*, u.user_id IS NULL AS no_user, m.movie_id IS NULL AS no_movie, m.title, m.genres
    FROM dedup d
    LEFT JOIN raters u ON u.user_id = d.user_id
    LEFT JOIN movies m ON m.movie_id = d.movie_id
)
SELECT 'duplicate_keys' AS check_name,
       (SELECT count(*) FROM (SELECT 1 FROM ratings GROUP BY user_id, movie_id HAVING count(*) > 1) x) AS n_before,
       (SELECT count(*) FROM (SELECT 1 FROM dedup GROUP BY user_id, movie_id HAVING count(*) > 1) x) AS n_after
UNION ALL SELECT 'user_orphans', (SELECT count(*) FROM marked WHERE no_user), 0::BIGINT
UNION ALL SELECT 'movie_orphans', (SELECT count(*) FROM marked WHERE NOT no_user AND no_movie), 0::BIGINT
UNION ALL SELECT 'out_of_range', (SELECT count(*) FROM marked WHERE NOT no_user AND NOT no_movie AND rating IS NOT NULL AND (rating < 1 OR rating > 5)), 0::BIGINT
UNION ALL SELECT 'null_rating', (SELECT count(*) FROM marked WHERE NOT no_user AND NOT no_movie AND rating IS NULL), 0::BIGINT
UNION ALL SELECT 'null_title', (SELECT count(*) FROM marked WHERE NOT no_user AND NOT no_movie AND rating BETWEEN 1 AND 5 AND title IS NULL), 0::BIGINT
UNION ALL SELECT 'null_genres', (SELECT count(*) FROM marked WHERE NOT no_user AND NOT no_movie AND rating BETWEEN 1 AND 5 AND genres IS NULL), 0::BIGINT
