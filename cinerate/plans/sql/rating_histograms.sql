-- with: joined
WITH vals AS (
    SELECT 'user_avg' AS histogram, avg(rating) AS v FROM joined GROUP BY user_id
    UNION ALL SELECT 'movie_avg', avg(rating) FROM joined GROUP BY movie_id
    UNION ALL SELECT 'popularity', count(*)::DOUBLE FROM joined GROUP BY movie_id
),
bins AS (SELECT * FROM (VALUES ('user_avg', 30), ('movie_avg', 30), ('popularity', 50)) t(histogram, n)),
ranges AS (
    SELECT v.histogram, b.n,
           CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
           CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
    FROM vals v JOIN bins b ON b.histogram = v.histogram
    GROUP BY v.histogram, b.n
),
widths AS (SELECT *, (hi - lo) / n AS w FROM ranges),
raw AS (
    SELECT v.histogram, v.v, r.lo, r.w, r.n,
           least(greatest(CAST(floor((v.v - r.lo) / r.w) AS INTEGER), 0), r.n - 1) AS b
    FROM vals v JOIN widths r ON r.histogram = v.histogram
),
down AS (
    SELECT *, CASE WHEN v < lo + b * w AND b > 0 THEN b - 1 ELSE b END AS b1 FROM raw
),
up AS (
    SELECT histogram, CASE WHEN v >= lo + (b1 + 1) * w AND b1 < n - 1 THEN b1 + 1 ELSE b1 END + 1 AS bin
    FROM down
),
counts AS (SELECT histogram, bin, count(*) AS n FROM up GROUP BY histogram, bin),
frame AS (
    SELECT r.histogram, CAST(s.bin AS INTEGER) AS bin, r.lo, r.w
    FROM widths r, generate_series(1, r.n) s(bin)
)
SELECT f.histogram, f.bin, f.lo + (f.bin - 1) * f.w AS lower, f.lo + f.bin * f.w AS upper,
       coalesce(c.n, 0) AS n
FROM frame f LEFT JOIN counts c ON c.histogram = f.histogram AND c.bin = f.bin
