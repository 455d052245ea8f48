-- with: stand_in
per_class AS (
    SELECT tn + fp + fn + tp AS n,
           CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1,
           CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1,
           CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0,
           CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0,
           CASE WHEN tn + fp + fn + tp = 0 THEN 0.0 ELSE (tp + fn) / (tn + fp + fn + tp) END AS w1,
           CASE WHEN tn + fp + fn + tp = 0 THEN 0.0 ELSE (tn + fp) / (tn + fp + fn + tp) END AS w0,
           CASE WHEN tn + fp + fn + tp = 0 THEN NULL ELSE (tp + tn) / (tn + fp + fn + tp) END AS accuracy
    FROM cells
)
