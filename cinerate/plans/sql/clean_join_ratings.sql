-- with: joined
SELECT * FROM joined
