-- with: sweep
SELECT threshold, precision, recall, f1, accuracy FROM sweep ORDER BY threshold
