-- with: joined
SELECT user_id, movie_id, ts,
       CAST(isodow(make_timestamp(ts * 1000000)) AS INTEGER) AS weekday,
       CAST(month(make_timestamp(ts * 1000000)) AS INTEGER) AS month,
       CAST(hour(make_timestamp(ts * 1000000)) AS INTEGER) AS hour
FROM joined
