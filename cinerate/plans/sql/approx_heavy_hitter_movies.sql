SELECT movie_id, count(*)::DOUBLE AS n_est FROM rating_events
GROUP BY movie_id HAVING count(*) >= 0.01 * (SELECT count(*) FROM rating_events)
