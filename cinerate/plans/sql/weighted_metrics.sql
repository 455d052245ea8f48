-- with: weighted
SELECT accuracy,
       w0 * p0 + w1 * p1 AS weighted_precision,
       w0 * r0 + w1 * r1 AS weighted_recall,
       w0 * (CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END)
         + w1 * (CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END) AS weighted_f1
FROM per_class
