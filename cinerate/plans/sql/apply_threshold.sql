-- with: stand_in
SELECT user_id, movie_id, label, score, prediction FROM predicted
