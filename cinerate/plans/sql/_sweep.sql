-- with: stand_in
sweep_cells AS (
    SELECT t.threshold,
           count(*) FILTER (WHERE s.label = 0 AND s.score < t.threshold) AS tn,
           count(*) FILTER (WHERE s.label = 0 AND s.score >= t.threshold) AS fp,
           count(*) FILTER (WHERE s.label = 1 AND s.score < t.threshold) AS fn,
           count(*) FILTER (WHERE s.label = 1 AND s.score >= t.threshold) AS tp
    FROM (VALUES (0.3::DOUBLE), (0.4::DOUBLE), (0.5::DOUBLE), (0.6::DOUBLE), (0.7::DOUBLE)) t(threshold)
    LEFT JOIN test_scores s ON true
    GROUP BY t.threshold
),
sweep_rates AS (
    SELECT threshold,
           CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1,
           CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1,
           CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0,
           CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0,
           CASE WHEN tn + fp + fn + tp = 0 THEN 0.0 ELSE (tp + fn) / (tn + fp + fn + tp) END AS w1,
           CASE WHEN tn + fp + fn + tp = 0 THEN 0.0 ELSE (tn + fp) / (tn + fp + fn + tp) END AS w0,
           CASE WHEN tn + fp + fn + tp = 0 THEN NULL ELSE (tp + tn) / (tn + fp + fn + tp) END AS accuracy
    FROM sweep_cells
),
sweep AS (
    SELECT threshold,
           round(w0 * p0 + w1 * p1, 4) AS precision,
           round(w0 * r0 + w1 * r1, 4) AS recall,
           round(w0 * (CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END)
                 + w1 * (CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END), 4) AS f1,
           round(accuracy, 4) AS accuracy
    FROM sweep_rates
)
