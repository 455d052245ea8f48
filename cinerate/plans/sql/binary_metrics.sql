-- with: stand_in
WITH pr AS (
    SELECT tn, fp, fn, tp,
           CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p,
           CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r
    FROM cells
)
SELECT CASE WHEN tn + fp + fn + tp = 0 THEN NULL ELSE (tp + tn) / (tn + fp + fn + tp) END AS accuracy,
       p AS precision, r AS recall,
       CASE WHEN p + r = 0 THEN 0.0 ELSE 2 * p * r / (p + r) END AS f1
FROM pr
