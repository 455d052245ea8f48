-- with: sweep
SELECT threshold, f1 FROM sweep ORDER BY f1 DESC NULLS LAST, threshold LIMIT 1
